"""Straightforward DuckDB SQL reference implementations of the corpus reports."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TEXT_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(len(words) - 2)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

REPEATED_SPANS = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), windows AS (
    SELECT *, CASE count(*) OVER ahead WHEN 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BASE_LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words,
           [{{'start': i, 'label': CASE WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                                        WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                                        WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END}}
            FOR i IN range(len(words))].list_filter(lambda place: place.label IS NOT NULL) AS found
    FROM texts
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word, found[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN found])), ','), '') AS base_labels
FROM places
"""
