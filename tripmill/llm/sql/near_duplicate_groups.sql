WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, 1 + greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM texts
), shingles AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
), components AS (
    SELECT doc_id, min(other_id) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
