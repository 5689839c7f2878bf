"""DuckDB SQL for the results of the ``trees`` jobs that do not train a tree."""

from crosscut.plans.shared_sql import DECIMAL_PATTERN

_POINTS_CTES = """
complete AS (
    SELECT * FROM labeled_points WHERE len(features) = 16 AND len([v FOR v IN features IF isfinite(v)]) = 16
),
usable AS (SELECT * FROM complete WHERE label BETWEEN 0 AND 99 AND label = floor(label)),
slots AS (
    SELECT point_id, label, (generate_subscripts(features, 1) - 1)::INTEGER AS slot, unnest(features) AS v
    FROM complete
),
usable_slots AS (SELECT * FROM slots SEMI JOIN usable USING (point_id)),
codes AS (
    SELECT slot, v, count(*) OVER (PARTITION BY slot) AS categories,
           row_number() OVER (PARTITION BY slot ORDER BY v != 0, v) - 1 AS code
    FROM usable_slots GROUP BY slot, v QUALIFY categories <= 4
)"""

FEATURE_INDEX = f"""
WITH {_POINTS_CTES}
SELECT point_id, slot, code IS NOT NULL AS is_categorical, ifnull(code::DOUBLE, v) AS indexed_value
FROM usable_slots LEFT JOIN codes USING (slot, v)
"""

FEATURE_INDEX_NEW_ROWS = f"""
WITH {_POINTS_CTES}
SELECT point_id, slot, ifnull(code, sizes.categories)::INTEGER AS category_code, code IS NULL AS is_unseen
FROM slots JOIN (SELECT DISTINCT slot, categories FROM codes) sizes USING (slot) LEFT JOIN codes USING (slot, v)
WHERE label IS NULL
"""

TREE_EVALUATE_GIVEN = f"""
WITH {_POINTS_CTES},
scored AS (
    SELECT label,
           IF(features[5] <= 0.5, IF(features[6] <= 40, 0, 1), IF(features[3] IN (20, 40), 2, 1))::DOUBLE AS prediction
    FROM usable
),
overall AS (SELECT count(*) FILTER (label = prediction) / count(*) AS accuracy FROM scored)
SELECT label, prediction, count(*) AS row_count, accuracy, 1 - accuracy AS test_error
FROM scored, overall GROUP BY label, prediction, accuracy
"""

LIBSVM_LOAD = f"""
WITH tokens AS (
    SELECT line_id, string_split_regex(trim(line, ' '), ' +') AS token FROM libsvm_lines
    WHERE regexp_full_match(trim(line, ' '), '{DECIMAL_PATTERN}( +[+]?[0-9]+:{DECIMAL_PATTERN})*')
),
valid AS (
    SELECT line_id, TRY_CAST(token[1] AS DOUBLE) AS label,
           [ifnull(TRY_CAST(split_part(entry, ':', 1) AS INTEGER), 0) FOR entry IN token[2:]] AS indexes,
           [TRY_CAST(split_part(entry, ':', 2) AS DOUBLE) FOR entry IN token[2:]] AS numbers
    FROM tokens
    WHERE isfinite(label) AND len([v FOR v IN numbers IF isfinite(v)]) = len(numbers)
      AND indexes = list_sort(list_distinct(indexes)) AND NOT list_contains(indexes, 0)
)
SELECT line_id, indexes[entry] - 1 AS slot, label, numbers[entry] AS feature_value,
       (SELECT ifnull(max(list_max(indexes)), 0) FROM valid) AS vector_size
FROM (SELECT *, unnest(range(1, greatest(len(indexes), 1) + 1)) AS entry FROM valid)
"""
