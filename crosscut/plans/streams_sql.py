"""DuckDB SQL for the final results of the ``streams`` jobs, treating all input as a single batch."""

from crosscut.plans.campus_sql import CURRENT_ENROLLMENTS
from crosscut.plans.profiling_sql import EXPORT_INCLUSIONS_CTES
from crosscut.plans.staff_sql import VALIDATED_LINES_CTES

STREAM_EMPLOYEE_INGEST = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, count(*) FILTER (accepted) AS accepted_rows,
       count(*) FILTER (NOT accepted AND NOT is_header) AS rejected_rows,
       max(nullif(TRY_CAST(f[3] AS DOUBLE), 'NaN'::DOUBLE)) FILTER (accepted) AS top_salary
FROM checked_lines GROUP BY file_name
"""

STREAM_TOP_EARNERS = """
SELECT company, count(*) AS employee_count,
       first(name ORDER BY salary DESC, name NULLS LAST) FILTER (NOT isnan(salary)) AS name,
       max(salary) FILTER (NOT isnan(salary)) AS salary
FROM employees GROUP BY company
"""

STREAM_ENROLLMENT_UPSERT = CURRENT_ENROLLMENTS

STREAM_DAILY_ENROLLMENTS = """
SELECT enrolled_at::DATE AS enrolled_on, count(*) AS row_count,
       count(*) FILTER (NOT EXISTS (FROM courses WHERE id = course_id)) AS unknown_course_rows,
       count(*) FILTER (received_at > enrolled_at + INTERVAL 24 HOURS) AS late_rows
FROM enrollments WHERE enrolled_at IS NOT NULL GROUP BY enrolled_on
"""

STREAM_IND_MONITOR = f"""
WITH {EXPORT_INCLUSIONS_CTES}
SELECT dep_file, dep_position, ref_file, ref_position, dep_values FROM inclusions
"""
