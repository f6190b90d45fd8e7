"""DuckDB reference implementations of the corpus queries expressible in SQL, intended for small tables."""

REPEATED_PASSAGES = r"""
    WITH split AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    windows AS (
        SELECT doc_id, unnest([{'start': n, 'passage': md5(array_to_string(words[n:n + 49], ' '))}
            FOR n IN range(1, len(words) - 48)], recursive := true)
        FROM split
    ),
    repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    removed AS (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
    WITH split AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
    grams AS (
        SELECT item_id, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS gram FROM items
    ),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
            unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS gram
        FROM split, (SELECT DISTINCT width FROM items)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
        FROM (
            SELECT doc_id, item_id, unnest(range(start, start + len(gram))) AS place
            FROM windows JOIN grams USING (gram)
        ) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_NEAR_COPIES = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
            AND list_bool_or([part <> 0 FOR part IN embedding])
    ),
    links AS MATERIALIZED (
        SELECT own.vec_id, other.vec_id AS partner FROM usable AS own JOIN usable AS other USING (label)
        WHERE own.vec_id <> other.vec_id AND list_cosine_similarity(own.vector, other.vector) >= 0.93
    ),
    reach(vec_id, origin) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT partner, origin FROM reach JOIN links USING (vec_id) WHERE origin < partner
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
        min(origin) AS component_id, vec_id = component_id AS kept
    FROM reach GROUP BY vec_id
"""
