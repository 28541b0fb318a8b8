"""DuckDB reference queries for the validation jobs."""

from caseloom.plans.inputs_sql import FOLDS_CTE, auc

_SCORED = """(SELECT target, riskassesment_940t AS score FROM case_base JOIN static_cb_0 USING (case_id)
              WHERE isfinite(riskassesment_940t))"""

WEEK_FOLDS = f"WITH RECURSIVE {FOLDS_CTE} FROM folds"

FOLD_BALANCE = f"""
    WITH RECURSIVE {FOLDS_CTE},
    sides AS (SELECT range::INT AS fold, unnest(['train', 'valid']) AS side FROM range(1, 6))
    SELECT sides.fold, side, count(DISTINCT week_num) AS n_weeks, count(case_id) AS n_cases,
           count(*) FILTER (target = 1) AS n_pos, avg(target) AS pos_rate
    FROM sides LEFT JOIN folds ON (folds.fold = sides.fold) = (side = 'valid') GROUP BY ALL"""

CLASS_WEIGHTS = """
    SELECT case_id, target,
           count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
    FROM case_base"""

FIRST_CASES = "SELECT *, row_number() OVER (ORDER BY case_id) - 1 AS row_num FROM case_base QUALIFY row_num < 50000"

BUREAU_SCORE_AUC = f"""
    SELECT n_pos, n_neg, (SELECT count(*) FROM case_base) - n_pos - n_neg AS n_unscored, auc
    FROM {auc(_SCORED, "score")}"""

BUREAU_SCORE_LOSS = f"""
    SELECT count(*) AS n_cases, sum(loss) AS sum_loss, avg(loss) AS mean_loss
    FROM (SELECT CASE WHEN score > 40 THEN score ELSE ln(1 + exp(score)) END - score * (0.995 * target + 0.0025) AS loss
          FROM {_SCORED})"""
