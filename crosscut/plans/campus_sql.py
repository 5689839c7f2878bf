"""DuckDB reference queries that compute the expected results of the ``campus`` jobs."""

from crosscut.plans.shared_sql import try_cast_integer

CURRENT_ENROLLMENTS = """
SELECT student_id, course_id, credits, received_at FROM enrollments
WHERE student_id IS NOT NULL AND course_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, course_id ORDER BY received_at DESC NULLS LAST, credits DESC NULLS LAST) = 1
"""

_COURSE_OVERLAPS = """
attendance AS (
    SELECT DISTINCT course_id, student_id FROM enrollments WHERE course_id IS NOT NULL AND student_id IS NOT NULL
),
sizes AS (SELECT course_id, count(*) AS size FROM attendance GROUP BY ALL),
common AS (
    SELECT a.course_id, b.course_id AS other_id, count(*) AS shared
    FROM attendance a JOIN attendance b ON a.student_id = b.student_id AND a.course_id != b.course_id
    GROUP BY ALL
)"""

CAMPUS_CSV_LOAD = """
SELECT nullif(COLUMNS(*), '') AS "\\0"
FROM (SELECT 'students', * FROM students
      UNION ALL SELECT 'enrollments', student_id, course_id, credits, NULL FROM enrollments
      UNION ALL SELECT 'courses', * FROM courses) stacked(table_name, field_1, field_2, field_3, field_4)
"""

CONFORM_BY_POSITION = f"""
SELECT {try_cast_integer("id", "BIGINT")} AS student_no, name AS full_name,
       {try_cast_integer("semester")} AS term, supervisor AS mentor
FROM students WHERE (id IS NULL) = (student_no IS NULL) AND (semester IS NULL) = (term IS NULL)
"""

DATES_FILL_AND_SHIFT = """
SELECT student_id, course_id, ifnull(credits, 'no_null_value') AS credits,
       enrolled_at::DATE + 7 AS date_next_week, false AS credits_is_null, received_at IS NULL AS received_is_null
FROM enrollments
"""

DATABASE_TABLE_READ = "SELECT * FROM courses"

WRITE_STUDENTS_TO_SINK = "SELECT * FROM students"

STUDENT_TOPIC_GRID = """
SELECT id, name, topic FROM students, (SELECT DISTINCT topic FROM courses WHERE topic IS NOT NULL)
"""

SUPERVISOR_PEER_PAIRS = """
SELECT DISTINCT supervisor, a.id AS left_id, b.id AS right_id
FROM students a JOIN students b USING (supervisor)
WHERE supervisor != '' AND a.id != '' AND b.id != '' AND a.id != b.id
"""

KNOWN_COURSE_ENROLLMENTS = (
    "SELECT * FROM enrollments SEMI JOIN courses ON course_id = id"
)

UNKNOWN_COURSE_ENROLLMENTS = (
    "SELECT * FROM enrollments ANTI JOIN courses ON course_id = id"
)

STUDENT_COURSE_LISTS = """
SELECT student_id, string_agg(course_id, ',' ORDER BY course_id) AS course_list, count(*) AS entry_count
FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY student_id
"""

STUDENT_CREDIT_TOTALS = f"""
WITH kept AS (SELECT * FROM ({CURRENT_ENROLLMENTS}) SEMI JOIN courses ON course_id = id)
SELECT id, count(course_id) AS course_count, ifnull(sum({try_cast_integer("credits")}), 0)::BIGINT AS total_credits
FROM (SELECT DISTINCT id FROM students WHERE id IS NOT NULL) LEFT JOIN kept ON id = student_id GROUP BY id
"""

TEACHER_STUDENT_COUNTS = f"""
SELECT teacher, count(DISTINCT s.id) AS student_count,
       count(DISTINCT s.id) FILTER ({try_cast_integer("semester")} > 3) AS senior_count
FROM courses c LEFT JOIN enrollments ON course_id = c.id LEFT JOIN students s ON student_id = s.id
WHERE teacher IS NOT NULL GROUP BY teacher
"""

COURSE_TOP_CO_ENROLLMENT = f"""
WITH {_COURSE_OVERLAPS}
SELECT course_id, size AS student_count, first(other_id ORDER BY shared DESC, other_id) AS companion_id,
       ifnull(max(shared), 0) AS shared_students
FROM sizes LEFT JOIN common USING (course_id) GROUP BY course_id, size
"""

COURSE_INCLUSIONS = f"""
WITH {_COURSE_OVERLAPS}
SELECT a.course_id AS dep_course, other_id AS ref_course, a.size AS dep_students, b.size AS ref_students
FROM common JOIN sizes a USING (course_id) JOIN sizes b ON b.course_id = other_id WHERE shared = a.size
"""

IND_VIOLATIONS = """
SELECT *, count(*) AS row_count
FROM (SELECT 'enrollments', 'student_id', student_id FROM enrollments ANTI JOIN students ON student_id = id
      UNION ALL SELECT 'enrollments', 'course_id', course_id FROM enrollments ANTI JOIN courses ON course_id = id
      UNION ALL SELECT 'student_genes', 'id', id FROM student_genes ANTI JOIN students USING (id)
     ) missing(dep_table, dep_column, missing_value)
WHERE missing_value IS NOT NULL GROUP BY ALL
"""

IND_INCREMENTAL = """
WITH delivered AS (
    SELECT ifnull(strftime(received_at, '%Y-%m'), 'unknown') AS delivery, student_id, course_id, credits
    FROM enrollments
),
dep AS (SELECT DISTINCT * FROM delivered UNPIVOT INCLUDE NULLS (v FOR dep_column IN (student_id, course_id, credits))),
ref AS (
    SELECT 'students' AS ref_table, * FROM students UNPIVOT (v FOR ref_column IN (id, name, semester, supervisor))
    UNION SELECT 'courses', * FROM courses UNPIVOT (v FOR ref_column IN (id, title, teacher, topic))
),
targets AS (
    SELECT 'students' AS ref_table, unnest(['id', 'name', 'semester', 'supervisor']) AS ref_column
    UNION ALL SELECT 'courses', unnest(['id', 'title', 'teacher', 'topic'])
),
so_far AS (
    SELECT DISTINCT d.delivery, dep_column, v
    FROM (SELECT DISTINCT delivery FROM delivered) d JOIN dep ON dep.delivery <= d.delivery
)
SELECT delivery, dep_column, ref_table, ref_column, count(checks.v) AS dep_values,
       dep_values - count(ref.v) AS missing_values, dep_values > 0 AND missing_values = 0 AS holds
FROM (SELECT * FROM so_far, targets) checks LEFT JOIN ref USING (ref_table, ref_column, v)
GROUP BY delivery, dep_column, ref_table, ref_column
"""

ENROLLMENT_LOAD_COUNTERS = f"""
WITH reasons AS (
    SELECT CASE WHEN coalesce(student_id, '') = '' THEN 'no_student'
                WHEN coalesce(course_id, '') = '' THEN 'no_course'
                WHEN {try_cast_integer("credits")} IS NULL THEN 'bad_credits'
                ELSE 'written' END AS reason
    FROM enrollments
)
SELECT counter_name, count(reason) AS row_count
FROM (VALUES ('no_student'), ('no_course'), ('bad_credits'), ('written')) AS counters(counter_name)
LEFT JOIN reasons ON reason = counter_name GROUP BY counter_name
"""
