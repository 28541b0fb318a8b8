"""DuckDB reference queries for the label noise jobs."""

from caseloom.plans.inputs_sql import VOTES_CTE

SUSPECT_COUNTS = f"""
    WITH {VOTES_CTE},
    rules AS (SELECT 1::BIGINT AS target, unnest([90, 92, 95, 97, 99]) AS threshold_pct
              UNION ALL SELECT 0, unnest([10, 12, 15, 17, 20]))
    SELECT rules.target, threshold_pct, count(case_id) AS n_flagged,
           count(case_id) / (SELECT count(*) FROM case_base) AS flagged_share
    FROM rules LEFT JOIN votes ON votes.target = rules.target AND abs(vote - votes.target) >= threshold_pct / 100
    GROUP BY rules.target, threshold_pct"""

NOISE_MASKS = f"""
    WITH {VOTES_CTE}
    SELECT case_id, if(target = 1, 'clean0.97', 'clean0.12') AS mask_name, target, vote, abs(vote - target) AS abs_error
    FROM votes WHERE abs_error >= if(target = 1, 0.97, 0.12)"""

UNMASKED_CASES = f"""
    WITH {VOTES_CTE}
    SELECT case_id, week_num, target, count(value)::INT AS n_filled FROM votes JOIN feature_cells USING (case_id)
    WHERE NOT (target = 1 AND 1 - vote >= 0.9) GROUP BY ALL"""
