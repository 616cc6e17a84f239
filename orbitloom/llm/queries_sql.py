"""What some of the corpus queries return, stated by brute force in DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

from orbitloom.llm.text import WORD_PATTERN

# Given `links(a, b)` in both directions and `ids(id)`: the smallest id that each one reaches.
_COMPONENTS = """
reached(id, other) AS (SELECT id, id FROM ids UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_TEXTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
        regexp_extract_all(lowered, '{WORD_PATTERN}') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM split WHERE len(w) > 0),
ids AS (SELECT doc_id AS id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN ids x ON a = x.id JOIN ids y ON b = y.id
    WHERE 100 * common >= 85 * (x.size + y.size - common)),
{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM ids JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.9),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

ARCHIVED_PAGES = f"""
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([('{ascii_uppercase}234567')[1 + ('0b' || bits[i:i + 4])::INT] FOR i IN range(1, 160, 5)], '')
        AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM hashed
"""

RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS w,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
phrases AS (SELECT doc_id, unnest([(i, w[i:i + 2]) FOR i IN range(1, len(w) - 1)]) AS found FROM split),
repeated AS (SELECT doc_id, found[1] AS start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, found[2]) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS words FROM repeated, range(3) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words, 0) AS n_repeat_words,
        len(regexp_extract_all(whole, '[\pL\pM]')) AS n_letters,
        [n_words < 50,
         100 * n_repeat_words > 50 * n_words,
         word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
         100 * n_symbols > 10 * n_words,
         100 * len(regexp_extract_all(whole, '\p{{Lu}}')) > 50 * n_letters,
         100 * n_letters < 60 * word_chars,
         100 * n_dup_lines > 30 * len(lines),
         100 * len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) > 90 * len(lines),
         100 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\r? *$')]) > 30 * len(lines),
         n_words > 100000] AS fails
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
    NOT list_bool_or(fails[1:6]) AND list_sum(fails[7:10]::INT[]) <= 1 AS kept,
    list_sum([fails[i + 1]::INT << i FOR i IN range(10)])::BIGINT AS failed_bits, 'standard-1' AS policy
FROM measured
"""
