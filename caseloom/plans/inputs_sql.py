"""DuckDB SQL that the other statements build on. It lists the columns itself and shares no code with the jobs."""

from collections.abc import Iterable

# The columns of each table by kind. Those of kinds t and l are listed by stored type: doubles, texts and the rest.
COLUMNS = {
    "case_base": {"dates": "date_decision"},
    "static_cb_0": {
        "numbers": "pmtaverage_3a pmtssum_45a",
        "dates": "assignmentdate_238d birthdate_574d dateofbirth_337d",
        "masked": "education_1103m maritalst_385m",
        "doubles": "days30_165l days90_310l days120_123l days360_512l riskassesment_940t",
        "texts": "requesttype_4525192l riskassesment_302t",
    },
    "static_0": {
        "numbers": "actualdpdtolerance_344p annuity_780a avgdbddpdlast24m_3658932p credamount_770a currdebt_22a "
        "disbursedcredamount_1113a downpmt_116a maininc_215a maxdpdlast12m_727p maxdpdlast24m_143p totaldebt_9a",
        "dates": "lastapplicationdate_877d lastrejectdate_50d payvacationpostpone_4187118d",
        "masked": "district_901m lastapprcommoditycat_1041m lastrejectreason_759m",
        "doubles": "applications30d_658l clientscnt_136l deferredmnthsnum_166l eir_270l interestrate_311l "
        "pctinstlsallpaidearl3d_427l pctinstlsallpaidlate1d_3546856l",
        "texts": "bankacctype_710l credtype_322l paytype_783l",
        "integers": "numinstls_657l pmtnum_254l",
        "flags": "isbidproduct_1095l",
    },
    "applprev_1": {
        "numbers": "actualdpd_943p annuity_853a credamount_590a currdebt_94a maxdpdtolerance_577p",
        "dates": "approvaldate_319d creationdate_885d",
        "masked": "cancelreason_3545846m rejectreason_755m",
        "doubles": "pmtnum_8l",
        "texts": "status_219l",
        "flags": "isbidproduct_390l",
        "indexes": "num_group1",
    },
    "tax_registry_a_1": {
        "numbers": "amount_4527230a",
        "dates": "recorddate_4527225d",
        "masked": "employername_902m",
        "indexes": "num_group1",
    },
    "credit_bureau_a_1": {
        "numbers": "debtoutstand_525a dpdmax_139p monthlyinstlamount_332a overdueamountmax_155a totalamount_6a",
        "dates": "dateofcredstart_739d dateofcredend_289d",
        "masked": "contractst_545m financialinstitution_591m",
        "doubles": "nominalrate_281l",
        "integers": "dpdmaxdatemonth_89t",
        "indexes": "num_group1",
    },
    "person_1": {
        "numbers": "mainoccupationinc_384a",
        "dates": "birth_259d empl_employedfrom_271d",
        "masked": "education_927m empladdr_zipcode_114m",
        "texts": "familystate_447l incometype_1044t role_1084l",
        "flags": "safeguarantyflag_411l",
        "indexes": "num_group1",
    },
    "deposit_1": {
        "numbers": "amount_416a",
        "dates": "contractenddate_991d openingdate_313d",
        "indexes": "num_group1",
    },
    "credit_bureau_a_2": {
        "numbers": "pmts_dpd_1073p pmts_dpd_303p pmts_overdue_1140a pmts_overdue_1152a",
        "masked": "collater_typofvalofguarant_298m subjectroles_name_541m",
        "doubles": "collater_valueofguarantee_1124l",
        "integers": "pmts_month_158t pmts_year_1139t",
        "indexes": "num_group1 num_group2",
    },
    "applprev_2": {
        "masked": "cacccardblochreas_147m",
        "texts": "conts_type_509l credacc_cards_status_52l",
        "indexes": "num_group1 num_group2",
    },
}
HISTORY_TABLES = list(COLUMNS)[3:]
STATIC_TABLES = ("static_cb_0", "static_0")
FILES = ["case_base", "static_cb_0", "static_0_0", "static_0_1", *HISTORY_TABLES]

STANDARD = {
    "numbers": "max last mean var",
    "dates": "max last mean",
    "rest": "max last",
}
WIDE = {
    "numbers": "max min last first mean",
    "dates": "max min last first mean",
    "masked": "max min last first count",
    "rest": "max min last first",
}
EPOCH = "DATE '1970-01-01'"


def columns(table: str, kinds: str) -> list[str]:
    """The columns of a table or file that have one of the given kinds."""
    listed = COLUMNS["static_0" if table.startswith("static_0") else table]
    return [name for kind in kinds.split() for name in listed.get(kind, "").split()]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, which stands in for ``#``."""
    return separator.join(template.replace("#", name) for name in names)


VALID_DATE = "CASE WHEN regexp_full_match(#, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND # > '0001' THEN try_cast(# AS DATE) END"
FINITE = "CASE WHEN isfinite(#::DOUBLE) THEN #::DOUBLE END"


def _convert_columns_sql(table: str, templates: dict[str, str]) -> str:
    changes = (
        expand_template(f"{template} AS #", columns(table, kinds))
        for kinds, template in templates.items()
    )
    return f"(SELECT * REPLACE ({', '.join(filter(None, changes))}) FROM {table})"


def typed_table_sql(table: str) -> str:
    """A table typed by column name."""
    return _convert_columns_sql(
        table, {"numbers": "#::DOUBLE", "dates": VALID_DATE, "masked": "#::VARCHAR"}
    )


def cleaned_table_sql(table: str) -> str:
    """A typed table with null for non-finite numbers."""
    return _convert_columns_sql(
        table, {"numbers doubles": FINITE, "dates": VALID_DATE, "masked": "#::VARCHAR"}
    )


def aggregates(
    table: str, rest: str = "", **by_kind: str
) -> list[tuple[str, str, str]]:
    """Name, kind and expression of the listed statistics for each kind of column, with ``rest`` for unlisted kinds."""
    order = ", ".join(columns(table, "indexes")) or "case_id"
    templates = {
        "raw": "max(#)",
        "first": f"first(# ORDER BY {order})",
        "last": f"last(# ORDER BY {order})",
    }
    arithmetic = {
        "mean": "avg(#)",
        "var": "var_samp(#)",
        "std": "stddev_samp(#)",
        "sum": "coalesce(sum(#), 0)",
    }
    found = []
    for kind in COLUMNS[table]:
        for statistic in by_kind.get(kind, rest).split():
            for name in columns(table, kind):
                operand = (
                    f"{name} - {EPOCH}"
                    if kind == "dates" and statistic in arithmetic
                    else name
                )
                expression = expand_template(
                    (templates | arithmetic).get(statistic, f"{statistic}(#)"),
                    [operand],
                )
                found.append(
                    (
                        name if statistic == "raw" else f"{statistic}_{name}",
                        kind,
                        expression,
                    )
                )
    return found


def aggregate_per_case_sql(table: str, **statistics: str) -> str:
    """A history table with one row of aggregates per case."""
    outputs = ", ".join(
        f"{expression} AS {name}"
        for name, _, expression in aggregates(table, **statistics)
    )
    return f"SELECT case_id, {outputs} FROM {cleaned_table_sql(table)} GROUP BY case_id"


def cells(table: str) -> str:
    """A table with one row per cell, ``case_id`` included: its type, and its value in the column for that type."""
    return f"""(
        SELECT id AS case_id, column_name, cell.type AS type, cell.value AS value,
               cell.type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_numeric,
               CASE WHEN is_numeric THEN try_cast(cell.value AS DOUBLE) END AS number_value,
               CASE WHEN cell.type = 'VARCHAR' THEN cell.value END AS text_value,
               CASE WHEN cell.type = 'BOOLEAN' THEN try_cast(cell.value AS BOOLEAN) END AS boolean_value,
               CASE WHEN cell.type = 'DATE' THEN try_cast(cell.value AS DATE) END AS date_value
        FROM (UNPIVOT (SELECT case_id AS id, {{'type': typeof(COLUMNS(*)), 'value': COLUMNS(*)::VARCHAR}} FROM {table})
              ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE cell))"""


def file_cells_sql(typed_by_name: bool) -> str:
    """The cells of all source files, with ``table_name``. An empty file gives null cells without a ``case_id``."""
    padded = "(SELECT source.* FROM (SELECT 1) LEFT JOIN {} AS source ON true)"
    sources = {
        name: cells(padded.format(typed_table_sql(name) if typed_by_name else name))
        for name in FILES
    }
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT '{name}' AS table_name, * FROM {sources[name]}" for name in FILES
        )
        + ")"
    )


_STATIC_DATES = [name for table in STATIC_TABLES for name in columns(table, "dates")]

STATIC_FEATURES_CTE = f"""
    static_0 AS (FROM static_0_1 UNION ALL BY NAME (FROM static_0_0 ANTI JOIN static_0_1 USING (case_id))),
    dated AS (
        SELECT * REPLACE ({expand_template("(# - date_decision)::INT AS #", _STATIC_DATES)}),
               month(date_decision)::INT AS month_decision, isodow(date_decision)::INT AS weekday_decision,
               year(date_decision)::INT AS year, day(date_decision)::INT AS day
        FROM {cleaned_table_sql("case_base")}
        LEFT JOIN {cleaned_table_sql("static_cb_0")} USING (case_id) LEFT JOIN {cleaned_table_sql("static_0")} USING (case_id)),
    static_features AS (SELECT * EXCLUDE (date_decision) FROM dated)"""


def _features_cte(statistics: dict[str, str]) -> str:
    outputs, joins, seen = [], [], set()
    for number, table in enumerate(HISTORY_TABLES, 2):
        joins.append(
            f"LEFT JOIN ({aggregate_per_case_sql(table, **statistics)}) AS t{number} USING (case_id)"
        )
        for name, kind, _ in aggregates(table, **statistics):
            value = f"t{number}.{name}"
            if kind == "dates":
                decision = (
                    f"(date_decision - {EPOCH})"
                    if name.startswith("mean")
                    else "date_decision"
                )
                value = f"trunc({value} - {decision})::INT"
            outputs.append(f"{value} AS {name}{f'_{number}' if name in seen else ''}")
            seen.add(name)
    return f"""{STATIC_FEATURES_CTE},
    features AS MATERIALIZED (
        SELECT dated.* EXCLUDE (date_decision), {", ".join(outputs)} FROM dated {" ".join(joins)}),
    feature_cells AS MATERIALIZED {cells("features")}"""


FEATURES_CTE = _features_cte(STANDARD)
WIDE_FEATURES_CTE = _features_cte(WIDE)

FEATURE_STATS_CTE = f"""{FEATURES_CTE},
    feature_stats AS (
        SELECT column_name, type, is_numeric, count(*) AS n_rows, count(value) AS n_filled,
               count(*) - count(value) AS n_null, count(DISTINCT [value]) AS n_values,
               min(number_value) AS min_value, max(number_value) AS max_value
        FROM feature_cells GROUP BY ALL)"""

RISK_BANDS = """
    SELECT case_id, riskassesment_302t,
           CASE WHEN low <= high AND high <= 255 THEN high - low END AS riskassesment_302t_rng,
           low + riskassesment_302t_rng / 2 AS riskassesment_302t_mean
    FROM (SELECT *, replace(riskassesment_302t, '%', '') AS bare,
                 CASE WHEN regexp_full_match(bare, '[0-9]+ - [0-9]+') THEN string_split(bare, ' - ') END AS bounds,
                 try_cast(bounds[1] AS INT) AS low, try_cast(bounds[2] AS INT) AS high
          FROM static_cb_0)"""

_CASE_BANDS = f"""(
    SELECT case_id, riskassesment_302t_rng, riskassesment_302t_mean
    FROM case_base LEFT JOIN ({RISK_BANDS}) USING (case_id))"""

BAND_CELLS = f"(FROM {cells(_CASE_BANDS)} WHERE column_name <> 'case_id')"

# Needs WITH RECURSIVE. Each step tries the next week in every fold and keeps the cheapest trial.
FOLDS_CTE = """
    weeks AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY abs(neg - pos) DESC, week_num) AS turn,
               greatest(sum(neg) OVER (), 1) AS all_neg, greatest(sum(pos) OVER (), 1) AS all_pos
        FROM (SELECT week_num, count(*) FILTER (target = 0) AS neg, count(*) FILTER (target = 1) AS pos
              FROM case_base GROUP BY ALL)),
    dealing(step, week_num, fold, negs, poss) AS (
        SELECT 0::BIGINT, NULL::BIGINT, 0, [0, 0, 0, 0, 0]::BIGINT[], [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT turn, week_num, tried, new_negs, new_poss
        FROM (SELECT *, cost > min(cost) OVER () + 1e-12 AS dearer
              FROM (SELECT turn, weeks.week_num, tried, negs[tried] + poss[tried] AS size,
                           [negs[i] + neg * (i = tried)::INT FOR i IN range(1, 6)] AS new_negs,
                           [poss[i] + pos * (i = tried)::INT FOR i IN range(1, 6)] AS new_poss,
                           (list_stddev_pop(new_negs) / all_neg + list_stddev_pop(new_poss) / all_pos) / 2 AS cost
                    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS tried FROM dealing) JOIN weeks ON turn = step + 1))
        QUALIFY row_number() OVER (ORDER BY dearer, size, tried) = 1),
    folds AS (SELECT case_id, week_num, target, fold FROM case_base JOIN dealing USING (week_num))"""


def log_odds_cte(trees: str = "true", inputs: str = "feature_cells") -> str:
    """``leaves`` and ``scores``: what the trees that meet a condition, and their models, give each case."""
    return f"""
    trees AS (FROM saved_trees WHERE {trees}),
    tests AS (SELECT tree_id, generate_subscripts(splits, 1) - 1 AS i, unnest(splits, recursive := true) FROM trees),
    positions AS (
        SELECT case_id, tree_id, sum(1 << i)::BIGINT AS position FROM tests JOIN {inputs} ON column_name = feature
        WHERE CASE WHEN category IS NULL THEN number_value > threshold ELSE text_value = category END GROUP BY ALL),
    leaves AS (
        SELECT case_id, week_num, target, model_group, fold, tree_num,
               coalesce(leaf_values[coalesce(position, 0) + 1], 0) AS leaf
        FROM (SELECT *, unnest((SELECT list(tree_id) FROM trees)) AS tree_id FROM case_base)
        JOIN trees USING (tree_id) LEFT JOIN positions USING (case_id, tree_id)),
    scores AS MATERIALIZED (
        SELECT case_id, week_num, target, model_group, fold, sum(leaf) AS log_odds, 1 / (1 + exp(-sum(leaf))) AS p
        FROM leaves GROUP BY ALL),
    votes AS (
        SELECT case_id, week_num, target, list_avg(list(p ORDER BY model_group, fold)) AS vote
        FROM scores GROUP BY ALL)"""


VOTES_CTE = f"""{FEATURES_CTE}, {log_odds_cte("model_group = 'b3'")}"""


def auc(table: str, score: str, *groups: str) -> str:
    """``n_pos``, ``n_neg`` and ``auc`` per group, by the rank sum of the defaults."""
    keys = expand_template("#, ", groups, "")
    return f"""(
        SELECT {keys} count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
               (sum(mid_rank) FILTER (target = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} true ORDER BY {score})
                        + (count(*) OVER (PARTITION BY {keys} {score}) - 1) / 2 AS mid_rank FROM {table})
        GROUP BY ({", ".join(groups)}))"""
