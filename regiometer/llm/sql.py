"""Brute-force DuckDB reference queries that define the expected output of three of the jobs."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(translate(text, '{_UPPER}', '{_LOWER}'), '{_WORD}') AS words
  FROM documents),
numbered AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
         generate_subscripts(words, 1) AS place
  FROM split),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
  FROM numbered QUALIFY place <= greatest(n_words - 3, 1)),
sizes AS (
  SELECT doc_id, count(shingle) AS size
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
in_common AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2),
links AS (
  SELECT a, b FROM in_common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * n >= 85 * (x.size + y.size - n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

TOP_QUANTISED_SCORES = """
WITH quantised AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.steps, r.steps)::BIGINT AS score
  FROM quantised q JOIN quantised r ON q.vec_id <> r.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

REPEATED_PASSAGE_REPORT = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents),
numbered AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
         generate_subscripts(words, 1) AS place
  FROM split),
windows AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
  FROM numbered),
judged AS (
  SELECT doc_id, place, word, place + 19 <= n_words
         AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
  FROM windows),
covered AS (
  SELECT doc_id, place, word, bool_or(repeats) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
