"""Brute-force DuckDB reference SQL for the corpus queries. Model scores cannot be expressed in plain SQL."""

REMOVED_BYTES = """
    WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents),
    bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
    strings AS (
        SELECT *, string_agg(byte, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        ) AS string
        FROM bytes
    ),
    starts AS (SELECT *, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS seen FROM strings),
    covered AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
    ),
    marked AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
    )
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

COSINE_COMPONENTS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS x
        FROM embeddings
        WHERE len(list_filter(embedding, lambda v: isfinite(v))) = len(embedding)
          AND len(list_filter(embedding, lambda v: v <> 0)) > 0
    ),
    links AS (
        SELECT a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.x) = len(b.x)
        WHERE CASE WHEN len(a.x) = len(b.x) THEN list_cosine_similarity(a.x, b.x) END >= 0.95
    ),
    reached AS (
        SELECT vec_id, vec_id AS target FROM embeddings
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.target
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(target) AS component_id, vec_id = min(target) AS kept
    FROM reached
    GROUP BY vec_id
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LICENSE_PHRASES = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ),
    phrases(label, phrase) AS (
        VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
               ('reserved', ['all', 'rights', 'reserved'])
    ),
    places AS (
        SELECT doc_id, label,
               unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS start
        FROM texts, phrases
    )
    SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id)
    GROUP BY ALL
"""

# DuckDB has no CRC-32 function, so the checksum for fold assignment is computed bitwise with the reversed polynomial.
UNIGRAM_SCORES = rf"""
    WITH id_bits AS (
        SELECT doc_id, doc_id::VARCHAR AS id,
               [(ascii(id[i // 8 + 1]) >> (i % 8)) & 1 FOR i IN range(8 * len(id))] AS bits
        FROM documents
    ),
    folds AS (
        SELECT doc_id, xor(4294967295, list_reduce(
            bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
        )) % 7 = 2 AS held_out
        FROM id_bits
    ),
    tokens AS (
        SELECT doc_id, held_out,
               unnest(list_append(regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+'), ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""

ARCHIVE_RECORDS = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', largest, NULL) AS refers_to
    FROM payloads
"""
