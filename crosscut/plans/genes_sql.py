"""DuckDB reference queries for the ``genes`` jobs whose results have no unresolved ties."""


def _substring_windows_cte(length: int) -> str:
    """Build CTEs listing every substring of ``length``, as ``piece``, for each distinct ``id`` and ``gene``."""
    return f"""
        genes AS (
            SELECT row_number() OVER (ORDER BY id, gene) AS gene_no, *
            FROM (SELECT DISTINCT id, gene FROM student_genes WHERE id != '' AND gene != '')
        ),
        windows AS (
            SELECT gene_no, id, place, substr(gene, place, {length}) AS piece
            FROM (SELECT *, unnest(range(1, length(gene) - {length} + 2)) AS place FROM genes)
        )"""


SHARED_MOTIFS = f"""
WITH {_substring_windows_cte(20)}
SELECT piece AS motif, count(DISTINCT id) AS id_count, count(*) AS occurrence_count
FROM windows GROUP BY piece HAVING id_count >= 5
"""

LCS_THRESHOLD_PAIRS = f"""
WITH {_substring_windows_cte(40)},
hits AS (
    SELECT a.id AS left_id, b.id AS right_id, [a.gene_no, b.gene_no, a.place - b.place] AS diagonal,
           a.place - row_number() OVER (PARTITION BY diagonal ORDER BY a.place) AS run
    FROM windows a JOIN windows b ON a.piece = b.piece AND a.id < b.id
)
SELECT left_id, right_id, (max(windows_in_run) + 39)::INTEGER AS match_length
FROM (SELECT *, count(*) AS windows_in_run FROM hits GROUP BY ALL) GROUP BY ALL
"""

GENE_FAMILIES = f"""
WITH RECURSIVE {_substring_windows_cte(40)},
links AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other FROM windows a JOIN windows b USING (piece)),
reach(id, relative) AS (
    SELECT id, id FROM genes UNION SELECT reach.id, other FROM reach JOIN links ON links.id = relative
)
SELECT id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY id
"""

LONGEST_GENE_PER_ID = """
SELECT id, first(gene ORDER BY length(gene) DESC, gene) AS gene, max(length(gene))::INTEGER AS gene_length,
       count(*) AS row_count
FROM student_genes WHERE id IS NOT NULL AND gene IS NOT NULL GROUP BY id
"""

REVERSE_COMPLEMENTS = """
SELECT id, translate(array_to_string(list_reverse(string_split(gene, '')), ''), 'ATCG', 'TAGC') AS mapped_gene
FROM student_genes
"""

GC_RICH_GENES = """
SELECT id, name, gene FROM student_genes
WHERE 100 * length(regexp_replace(gene, '[^GC]', '', 'g')) > 55 * length(gene)
"""

GENE_SUMMARY = """
WITH letters AS (SELECT DISTINCT unnest(string_split(gene, '')) AS letter FROM student_genes)
SELECT (SELECT ifnull(string_agg(letter, '' ORDER BY letter), '') FROM letters) AS alphabet,
       ifnull(sum(length(gene)), 0)::BIGINT AS total_length, ifnull(max(length(gene)), 0)::INTEGER AS max_length
FROM student_genes
"""
