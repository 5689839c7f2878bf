"""DuckDB reference queries for the ``profiling`` jobs, based on self-joins of column values."""

from crosscut.plans.campus import FILE_COLUMNS
from crosscut.plans.profiling import WAREHOUSE_TABLES
from crosscut.plans.shared_sql import fields, try_cast_integer, is_decimal

_EXPORT_CTES = f"""
headers AS (SELECT file_name, {fields("header_line", ";")} AS names FROM export_files),
file_columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS place, unnest(names) AS name FROM headers
),
file_rows AS (
    SELECT file_name, line_no, {fields("line", ";")} AS f FROM export_lines WHERE trim(line, ' ') != ''
),
cells AS (SELECT file_name, line_no, place, f[place] AS v FROM file_rows JOIN file_columns USING (file_name))"""

_IND_POSITION_COLUMNS = "dep_file, dep_position, ref_file, ref_position"


def _column_overlaps_sql(value_expr: str = "v", cells: str = "cells") -> str:
    """Build a subquery counting the distinct and shared ``value_expr`` values of each overlapping column pair."""
    return f"""(
        WITH sets AS (
            SELECT *, count(*) OVER (PARTITION BY file_name, place) AS size
            FROM (SELECT DISTINCT file_name, place, {value_expr} AS member FROM {cells}) WHERE member != ''
        )
        SELECT a.file_name AS dep_file, a.place AS dep_position, b.file_name AS ref_file, b.place AS ref_position,
               a.size AS dep_values, b.size AS ref_values, count(*) AS shared_values
        FROM sets a JOIN sets b USING (member) WHERE (a.file_name, a.place) != (b.file_name, b.place) GROUP BY ALL
    )"""


EXPORT_INCLUSIONS_CTES = f"{_EXPORT_CTES}, inclusions AS (SELECT * FROM {_column_overlaps_sql()} WHERE shared_values = dep_values)"

IND_DISCOVER_FOLDER = f"""
WITH {EXPORT_INCLUSIONS_CTES}
SELECT dep_file, dep_position, dep.name AS dep_column, ref_file, ref_position, ref.name AS ref_column
FROM inclusions JOIN file_columns dep ON dep.file_name = dep_file AND dep.place = dep_position
                JOIN file_columns ref ON ref.file_name = ref_file AND ref.place = ref_position
"""

_WAREHOUSE_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS file_name, *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME place VALUE v)"""
    for table in WAREHOUSE_TABLES
)

IND_DISCOVER_WAREHOUSE = f"""
WITH cells AS ({_WAREHOUSE_CELLS})
SELECT dep_file AS dep_table, dep_position AS dep_column, ref_file AS ref_table, ref_position AS ref_column
FROM {_column_overlaps_sql()} WHERE shared_values = dep_values
"""

FOLDER_INVENTORY = f"""
WITH {_EXPORT_CTES}
SELECT file_name, len(names)::INTEGER AS column_count, count(f) AS row_count,
       count(f) FILTER (len(f) != len(names)) AS ragged_rows,
       (SELECT count(*) FROM cells WHERE cells.file_name = headers.file_name AND v IS NULL) AS null_cells
FROM headers LEFT JOIN file_rows USING (file_name) GROUP BY file_name, names
"""

COLUMN_PROFILE = f"""
WITH {_EXPORT_CTES}
SELECT file_name, place AS column_position, name AS column_name, count(v) AS value_count,
       count(line_no) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value, max(length(v))::INTEGER AS max_length,
       distinct_count > 0 AND distinct_count = count(line_no) AS is_key
FROM file_columns LEFT JOIN cells USING (file_name, place) GROUP BY file_name, place, name
"""

IND_PARTIAL = f"""
WITH {_EXPORT_CTES}
SELECT {_IND_POSITION_COLUMNS}, dep_values, shared_values, shared_values / dep_values AS containment
FROM {_column_overlaps_sql()} WHERE 10 * shared_values >= 9 * dep_values
"""

IND_COUNTEREXAMPLES = f"""
WITH {_EXPORT_CTES}
SELECT {_IND_POSITION_COLUMNS}, dep.v AS missing_value, count(*) AS row_count
FROM {_column_overlaps_sql()} JOIN cells dep ON dep.file_name = dep_file AND dep.place = dep_position
     ANTI JOIN cells ref ON ref.file_name = ref_file AND ref.place = ref_position AND ref.v = dep.v
WHERE 10 * shared_values >= 9 * dep_values AND dep.v IS NOT NULL GROUP BY ALL
"""

_NORMALIZED_VALUE_EXPR = r"""regexp_replace(
    translate(trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^0*([0-9]+)$', '\1')"""

IND_NORMALIZED = f"""
WITH {EXPORT_INCLUSIONS_CTES}
SELECT {_IND_POSITION_COLUMNS}, inclusions.dep_values IS NOT NULL AS holds_exactly
FROM {_column_overlaps_sql(_NORMALIZED_VALUE_EXPR)} loose LEFT JOIN inclusions USING ({_IND_POSITION_COLUMNS})
WHERE loose.shared_values = loose.dep_values
"""

IND_CONDITIONAL = f"""
WITH {EXPORT_INCLUSIONS_CTES},
kinds AS (SELECT file_name, place FROM cells GROUP BY ALL HAVING count(DISTINCT v) BETWEEN 2 AND 10),
slices AS (
    SELECT file_name AS dep_file, dep.place AS dep_position,
           kind.place AS condition_position, kind.v AS condition_value, dep.v,
           count(*) OVER (PARTITION BY file_name, dep.place, kind.place, kind.v) AS dep_values
    FROM cells kind JOIN kinds USING (file_name, place) JOIN cells dep USING (file_name, line_no)
    WHERE dep.place != kind.place AND kind.v IS NOT NULL AND dep.v IS NOT NULL
    GROUP BY file_name, dep.place, kind.place, kind.v, dep.v
),
included AS (
    SELECT dep_file, dep_position, condition_position, condition_value,
           file_name AS ref_file, place AS ref_position, dep_values
    FROM slices JOIN (SELECT DISTINCT file_name, place, v FROM cells) USING (v)
    WHERE dep_values >= 10 AND (dep_file, dep_position) != (file_name, place)
    GROUP BY ALL HAVING count(*) = dep_values
)
SELECT * FROM included ANTI JOIN inclusions USING ({_IND_POSITION_COLUMNS})
"""

IND_MINIMAL_COVER = f"""
WITH {EXPORT_INCLUSIONS_CTES},
edges AS (
    SELECT {{f: dep_file, p: dep_position}} AS dep, {{f: ref_file, p: ref_position}} AS ref,
           dep_values = ref_values AS is_equal
    FROM inclusions
),
followers AS (SELECT dep, min(ref) AS ref FROM edges WHERE is_equal AND ref < dep GROUP BY dep),
proper AS (SELECT dep, ref FROM edges WHERE NOT is_equal),
links AS (
    SELECT *, 'equal' AS link_kind FROM followers
    UNION ALL
    SELECT *, 'within' FROM (FROM proper EXCEPT SELECT a.dep, b.ref FROM proper a JOIN proper b ON a.ref = b.dep)
    WHERE dep NOT IN (SELECT dep FROM followers) AND ref NOT IN (SELECT dep FROM followers)
)
SELECT dep.f AS dep_file, dep.p AS dep_position, ref.f AS ref_file, ref.p AS ref_position, link_kind FROM links
"""

FOREIGN_KEY_CANDIDATES = f"""
WITH {EXPORT_INCLUSIONS_CTES}
SELECT {_IND_POSITION_COLUMNS}, dep_values / ref_values AS coverage,
       (rank() OVER (PARTITION BY dep_file, dep_position ORDER BY ref_values))::INTEGER AS target_rank
FROM inclusions WHERE ref_values = (SELECT count(*) FROM file_rows WHERE file_name = ref_file)
"""

TEXT_LINE_SEARCH = (
    "SELECT file_name, line FROM export_lines WHERE contains(line, '; see memo')"
)

_CAMPUS_CELLS = " UNION ALL ".join(
    f"SELECT 'campus/{table}.csv', {position}, '{column}', {column} FROM {table}"
    for table, columns in FILE_COLUMNS.items()
    for position, column in enumerate(columns, 1)
)

IND_DISCOVER_FILE_LIST = f"""
WITH {_EXPORT_CTES},
listed AS (
    SELECT 'export/' || file_name AS file_name, place, name, v
    FROM cells JOIN file_columns USING (file_name, place) WHERE ends_with(cells.file_name, '.csv')
    UNION ALL {_CAMPUS_CELLS}
),
named AS (SELECT DISTINCT file_name, place, name FROM listed)
SELECT dep_file, dep_position, dep.name AS dep_column, ref_file, ref_position, ref.name AS ref_column
FROM {_column_overlaps_sql(cells="listed")}
JOIN named dep ON dep.file_name = dep_file AND dep.place = dep_position
JOIN named ref ON ref.file_name = ref_file AND ref.place = ref_position
WHERE shared_values = dep_values
"""

CSV_LOAD_INFERRED = f"""
WITH {_EXPORT_CTES},
types AS (
    SELECT file_name, place,
           CASE WHEN count(v) = 0 THEN 'string'
                WHEN count({try_cast_integer("v")}) = count(v) THEN 'int'
                WHEN count({try_cast_integer("v", "BIGINT")}) = count(v) THEN 'bigint'
                WHEN bool_and({is_decimal("v")}) THEN 'double'
                ELSE 'string' END AS column_type
    FROM cells GROUP BY ALL
)
SELECT file_name, place AS column_position, name AS column_name, column_type,
       CASE WHEN column_type IN ('int', 'bigint') THEN TRY_CAST(v AS BIGINT) END AS integer_value,
       CASE WHEN column_type = 'double' THEN TRY_CAST(v AS DOUBLE) END AS double_value,
       CASE WHEN column_type = 'string' THEN v END AS text_value
FROM cells JOIN types USING (file_name, place) JOIN file_columns USING (file_name, place)
"""
