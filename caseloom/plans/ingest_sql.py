"""DuckDB reference queries for the ingestion jobs."""

from caseloom.plans.inputs_sql import (
    FILES,
    VALID_DATE,
    cleaned_table_sql,
    columns,
    expand_template,
    file_cells_sql,
    typed_table_sql,
)

TYPED_PERSONS = f"FROM {typed_table_sql('person_1')}"

NARROW_KEY_PAYMENTS = f"""
    SELECT * REPLACE (num_group1::INT AS num_group1, num_group2::INT AS num_group2) FROM {typed_table_sql("credit_bureau_a_2")}"""

CAST_FAILURE_COUNTS = f"""
    SELECT table_name, column_name, replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           n_rows, n_rows - n_after AS n_null, n_before - n_after AS n_invalid
    FROM (SELECT table_name, column_name, type, count(case_id) AS n_rows, count(value) AS n_after
          FROM {file_cells_sql(typed_by_name=True)} GROUP BY ALL)
    JOIN (SELECT table_name, column_name, count(value) AS n_before FROM {file_cells_sql(typed_by_name=False)} GROUP BY ALL)
    USING (table_name, column_name)"""

INVALID_DATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, case_id, {[*columns(table, "indexes"), "NULL"][0]}::BIGINT AS num_group1,
               '{name}' AS column_name, {name} AS raw_value
        FROM {table} WHERE {name} IS NOT NULL AND {expand_template(VALID_DATE, [name])} IS NULL"""
    for table in FILES
    for name in columns(table, "dates")
)

KEY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {len(columns(table, "indexes"))} AS depth, count(*) AS n_rows,
               count(DISTINCT case_id) AS n_cases,
               count(*) - count(DISTINCT [case_id{expand_template(", #", columns(table, "indexes"), "")}]) AS n_repeats,
               count(*) FILTER (case_id NOT IN (SELECT case_id FROM case_base)) AS n_unknown_rows,
               (SELECT count(*) FROM case_base ANTI JOIN {table} USING (case_id)) AS n_missing_cases,
               coalesce((SELECT count(*) FROM {table} GROUP BY case_id ORDER BY 1 DESC LIMIT 1), 0) AS max_case_rows,
               count(*) FILTER (try_cast(case_id AS UINTEGER) IS NULL
                   {expand_template(" OR try_cast(# AS USMALLINT) IS NULL", columns(table, "indexes"), "")}) AS n_wide_keys
        FROM {table}"""
    for table in FILES[1:]
)

STACKED_APPLICATIONS = expand_template(
    "SELECT *, '#' AS source_table FROM #",
    ["static_0_0", "static_0_1"],
    " UNION ALL BY NAME ",
)

MERGED_APPLICATIONS = f"""
    SELECT *, if(case_id IN (SELECT case_id FROM static_0_0), 'replaced', 'inserted') AS merge_action
    FROM {cleaned_table_sql("static_0_1")}
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM {cleaned_table_sql("static_0_0")} ANTI JOIN static_0_1 USING (case_id)"""

FIRST_PAYMENTS = """
    FROM credit_bureau_a_2 QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY num_group1, num_group2) = 1"""

CLEANED_TAXES = f"FROM {cleaned_table_sql('tax_registry_a_1')}"

TAX_LINE_COUNT = r"""
    SELECT count(*) AS n_records,
           (count(*) + coalesce(sum(len(regexp_extract_all(
               concat(recorddate_4527225d, ',', employername_902m), '\r\n|\r|\n'))), 0))::BIGINT AS n_lines
    FROM tax_registry_a_1"""
