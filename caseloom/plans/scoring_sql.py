"""DuckDB reference queries for the scoring jobs."""

from caseloom.plans.inputs_sql import (
    BAND_CELLS,
    FEATURE_STATS_CTE,
    FEATURES_CTE,
    FOLDS_CTE,
    VOTES_CTE,
    auc,
    expand_template,
    log_odds_cte,
)
from caseloom.plans.matrices_sql import SCORING_CELLS_CTE

_CELLS_WITH_RISK_BANDS = f"(FROM feature_cells UNION ALL FROM {BAND_CELLS})"
_ALL_MODELS_CTE = f"{FEATURES_CTE}, {log_odds_cte(inputs=_CELLS_WITH_RISK_BANDS)}"
_STACKED_MODELS = [
    f"{group}_{fold}" for group in ("a1", "a2", "b1", "b2") for fold in range(1, 6)
]

ENSEMBLE_SCORES = f"""
    WITH {SCORING_CELLS_CTE}, {log_odds_cte("model_group = 'a3'", "scoring_cells")}
    SELECT case_id, target, vote AS probability, (SELECT auc FROM {auc("votes", "vote")}) AS auc FROM votes"""

JOINT_VOTE_SCORES = f"""
    WITH {FEATURES_CTE}, {log_odds_cte("model_group IN ('a3', 'b3')", _CELLS_WITH_RISK_BANDS)}
    SELECT case_id, target, vote AS probability, (SELECT auc FROM {auc("votes", "vote")}) AS auc FROM votes"""

UNLABELLED_SCORES = f"""
    WITH {FEATURES_CTE}, {log_odds_cte("model_group = 'a1'")}
    SELECT case_id, vote AS probability FROM votes"""

MODEL_PROBABILITIES = f"""
    WITH {FEATURES_CTE}, {log_odds_cte("model_group IN ('a1', 'a2', 'b1', 'b2')")}
    SELECT case_id, target, {expand_template("max(p) FILTER (model_group || '_' || fold = '#') AS p_#", _STACKED_MODELS)},
           avg(p) AS vote
    FROM scores GROUP BY ALL"""

ENSEMBLE_COMPARISON = f"""
    WITH {_ALL_MODELS_CTE},
    ensembles AS (
        SELECT coalesce(model_group, 'all') AS ensemble, target, count(*) AS n_models,
               list_avg(list(p ORDER BY model_group, fold)) AS vote
        FROM scores GROUP BY case_id, target, ROLLUP (model_group))
    SELECT ensemble, n_models, auc, mse,
           CASE WHEN ensemble = 'all' THEN avg(auc) FILTER (ensemble <> 'all') OVER () END AS mean_group_auc
    FROM (SELECT ensemble, n_models, avg((vote - target) ** 2) AS mse FROM ensembles GROUP BY ALL)
    JOIN {auc("ensembles", "vote", "ensemble")} USING (ensemble)"""

WEEKLY_AUCS = f"""
    WITH {VOTES_CTE}
    SELECT week_num, n_cases, n_pos, mean_vote, auc
    FROM (SELECT week_num, count(*) AS n_cases, avg(vote) AS mean_vote FROM votes GROUP BY ALL)
    JOIN {auc("votes", "vote", "week_num")} USING (week_num)"""

SAVED_FOLD_AUCS = f"""
    WITH RECURSIVE {_ALL_MODELS_CTE}, {FOLDS_CTE}, held_out AS (FROM scores SEMI JOIN folds USING (case_id, fold))
    SELECT model_group, fold, coalesce(n_pos + n_neg, 0) AS n_cases, auc,
           avg(auc) OVER (PARTITION BY model_group) AS mean_auc
    FROM (SELECT DISTINCT model_group, fold FROM trees)
    LEFT JOIN {auc("held_out", "log_odds", "model_group", "fold")} USING (model_group, fold)"""

AUCS_BY_TREE = f"""
    WITH RECURSIVE {VOTES_CTE}, {FOLDS_CTE},
    staged AS (
        SELECT fold, tree_num, target, sum(sum(leaf)) OVER (PARTITION BY case_id ORDER BY tree_num) AS log_odds
        FROM leaves SEMI JOIN folds USING (case_id, fold) GROUP BY case_id, fold, tree_num, target)
    SELECT fold, tree_num, auc,
           auc IS NOT NULL AND rank() OVER (PARTITION BY fold ORDER BY auc DESC NULLS LAST, tree_num) = 1 AS is_best
    FROM (SELECT DISTINCT fold, tree_num FROM trees)
    LEFT JOIN {auc("staged", "log_odds", "fold", "tree_num")} USING (fold, tree_num)"""

MODEL_CATALOGS = f"""
    WITH {FEATURE_STATS_CTE}
    SELECT model_group, feature, count(DISTINCT fold) AS n_models, count(*) AS n_tests,
           bool_or(category IS NOT NULL) AS is_category, column_name IS NOT NULL AS available,
           n_null / n_rows AS null_rate
    FROM (SELECT model_group, fold, unnest(splits, recursive := true) FROM saved_trees)
    LEFT JOIN feature_stats ON column_name = feature WHERE feature IS NOT NULL GROUP BY ALL"""
