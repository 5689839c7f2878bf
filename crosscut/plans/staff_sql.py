"""DuckDB reference queries for the ``staff`` jobs."""

from crosscut.plans.shared_sql import fields, try_cast_integer, is_decimal

_EMPLOYEES_WITH_SALARY = "(SELECT * FROM employees WHERE NOT isnan(salary))"

_SPLIT_LINES_CTE = f"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, {fields("line", ",")} AS f
    FROM employee_lines
    QUALIFY is_header OR trim(line, ' ') != ''
)"""

VALIDATED_LINES_CTES = f"""{_SPLIT_LINES_CTE},
checked_lines AS (
    SELECT *, NOT is_header AND len(f) = 4
              AND (f[2] IS NULL OR {try_cast_integer("f[2]")} IS NOT NULL)
              AND (f[3] IS NULL OR {is_decimal("f[3]")}) AS accepted
    FROM split_lines
)"""

EMPLOYEE_CSV_LOAD = f"""
WITH {VALIDATED_LINES_CTES}
SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS age, TRY_CAST(f[3] AS DOUBLE) AS salary, f[4] AS company
FROM checked_lines WHERE accepted
"""

EMPLOYEE_REJECTIONS = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name,
       CASE WHEN len(f) != 4 THEN 'wrong number of fields'
            WHEN f[2] IS NOT NULL AND {try_cast_integer("f[2]")} IS NULL THEN 'invalid age'
            ELSE 'invalid salary' END AS problem,
       count(*) AS line_count, min(line) AS example
FROM checked_lines WHERE NOT accepted AND NOT is_header GROUP BY ALL
"""

CSV_INFER_TYPES = f"""
WITH {_SPLIT_LINES_CTE},
header AS (
    SELECT file_name, generate_subscripts(f, 1)::INTEGER AS column_position, unnest(f) AS column_name
    FROM split_lines WHERE is_header
),
cells AS (
    SELECT header.*, f[column_position] AS v
    FROM header LEFT JOIN split_lines l ON l.file_name = header.file_name AND NOT is_header
)
SELECT file_name, column_position, column_name,
       CASE count(v) WHEN 0 THEN 'string'
                     WHEN count({try_cast_integer("v")}) THEN 'int'
                     WHEN count({try_cast_integer("v", "BIGINT")}) THEN 'bigint'
                     WHEN count_if({is_decimal("v")}) THEN 'double'
                     ELSE 'string' END AS inferred_type,
       count(v) AS value_count
FROM cells GROUP BY file_name, column_position, column_name
"""

FORMATS_ROUND_TRIP = """
SELECT 'json' AS file_format, * FROM employees UNION ALL SELECT 'parquet', * FROM employees
"""

SENIOR_TOP_SALARIES = f"""
SELECT (row_number() OVER (ORDER BY salary DESC, name NULLS FIRST, age, company NULLS FIRST))::INTEGER AS place, *
FROM {_EMPLOYEES_WITH_SALARY} WHERE age > 95 QUALIFY place <= 10
"""

COMPANY_TOP_EARNERS = f"""
SELECT company, first(name ORDER BY salary DESC, name NULLS LAST) AS name, max(salary) AS salary,
       rank() OVER (ORDER BY max(salary) DESC) AS salary_rank
FROM {_EMPLOYEES_WITH_SALARY} GROUP BY company
"""

COMPANY_TOP_THREE = f"""
SELECT company, (rank() OVER (PARTITION BY company ORDER BY salary DESC))::INTEGER AS salary_rank,
       name, age, salary
FROM {_EMPLOYEES_WITH_SALARY} QUALIFY salary_rank <= 3
"""

SALARY_RANKING = """
SELECT rank() OVER (ORDER BY IF(isnan(salary), NULL, salary) DESC NULLS LAST) AS salary_rank, * FROM employees
"""

NAME_LIST_SCREENING = """
SELECT IF(name IN ('Orveth', 'Kaluna', 'Dresmi'), 'listed', 'unlisted') AS selection, * FROM employees
UNION ALL SELECT 'second', * FROM employees WHERE name = 'Kaluna'
"""

COMPANY_COUNTERS = """
SELECT company, (SELECT count(*) FROM employees e WHERE e.company = watched.company) AS employee_count
FROM (VALUES ('Quorvane Works'), ('Belmarix Labs')) watched(company)
"""

RECORDS_AS_TABLE = """
SELECT *, (SELECT count(*) FROM employees e WHERE e.name = p.name AND e.age = p.age) AS employee_count
FROM (VALUES ('Orveth', 'Tannoku', 40), ('Kaluna', 'Mirevosh', 51), ('Dresmi', 'Ulvarek', 33))
     p(name, surname, age)
"""

WIDEN_WITH_CONSTANTS = """
SELECT name AS employee, 'nonce' AS tag, 3.1415::DOUBLE AS factor, true AS flag,
       age::VARCHAR AS age_text, age::DOUBLE * 2 + 0.5 AS age_scaled
FROM employees
"""

NUMBER_LABELS = """
SELECT number, 'This is a number: ' || number AS sentence
FROM (SELECT row_number() OVER () - 1 AS number FROM employees) WHERE contains(number::VARCHAR, '1')
"""

RECORD_GREETINGS = """
SELECT record_id,
       CASE WHEN person IS NOT NULL THEN ifnull(person.name, 'null') || ' says hello' END AS greeting,
       CASE WHEN pet IS NOT NULL
            THEN printf('Pet(name=%s, age=%s) is cute', ifnull(pet.name, 'null'), ifnull(pet.age::VARCHAR, 'null'))
       END AS compliment
FROM pet_owners
"""

COMPANY_PAY_SUMMARIES = """
SELECT company, count(*) AS head_count,
       (quantile_disc(known, 0.5) - quantile_disc(-known, 0.5)) / 2 AS median_salary,
       max(known) - max(known, 2)[2] AS lead_over_second
FROM (SELECT company, IF(isnan(salary), NULL, salary) AS known FROM employees) GROUP BY company
"""
