"""SQL statements (DuckDB dialect) of what the jobs compute.

These statements restate the rules of the jobs in plain SQL over the input
tables registered as views under their own names.  The test suite runs them
with DuckDB on small collections and compares the Spark results with them.
They are specifications, not the implementation: the Spark jobs do not use them.
"""

# A sparse number: digits with optional point and exponent, or NaN/Infinity.
_NUM = r"[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"

# Parse and validate sparse records of a table with a ``value`` column.
# {src} is a relation with the key columns and ``value``; {keys} lists them.
_SPARSE = r"""
s1 AS (SELECT {keys}, value,
         string_split(regexp_replace(regexp_replace(value, '\r+$', ''), '\t+$', ''), chr(9)) AS f
       FROM {src}),
s2 AS (SELECT {keys}, value, f[1] AS id, len(f) = 2 AS accepted,
         CASE WHEN len(f) = 2 THEN list_filter(string_split(f[2], ','), lambda p: p <> '') END AS pieces
       FROM s1),
s3 AS (SELECT *, list_transform(pieces, lambda p: string_split(p, ':')) AS kv FROM s2),
s4 AS (SELECT *,
         CASE WHEN NOT accepted THEN 'field_count'
              WHEN len(pieces) = 0 THEN 'empty'
              WHEN list_bool_or(list_transform(kv, lambda a: len(a) <> 2
                     OR NOT regexp_full_match(a[1], '[+-]?[0-9]+')
                     OR NOT regexp_full_match(a[2], '""" + _NUM + r"""'))) THEN 'malformed'
              WHEN list_bool_or(list_transform(kv, lambda a: TRY_CAST(a[1] AS BIGINT) IS NULL
                     OR TRY_CAST(a[1] AS BIGINT) < 0 OR TRY_CAST(a[1] AS BIGINT) > 4095)) THEN 'bin_range'
              WHEN list_bool_or(list_transform(kv, lambda a: isnan(CAST(a[2] AS DOUBLE))
                     OR CAST(a[2] AS DOUBLE) < 0 OR CAST(a[2] AS DOUBLE) > 1)) THEN 'weight_range'
              WHEN len(list_distinct(list_transform(kv, lambda a: CAST(a[1] AS BIGINT)))) <> len(kv)
                THEN 'duplicate_bin'
         END AS reject_reason
       FROM s3),
{name} AS (SELECT {keys}, value, id, accepted, reject_reason,
         CASE WHEN reject_reason IS NULL THEN list_sort(list_transform(kv, lambda a:
           {{'bin': CAST(a[1] AS INTEGER), 'weight': CAST(a[2] AS DOUBLE)}})) END AS features
       FROM s4)
"""


def sparse_cte(name: str, src: str, keys: str) -> str:
    """CTE text defining ``name`` as parsed records of ``src``."""
    body = _SPARSE.format(src=src, keys=keys, name=name)
    return body.replace("s1 AS", f"{name}_s1 AS").replace("FROM s1", f"FROM {name}_s1") \
        .replace("s2 AS", f"{name}_s2 AS").replace("FROM s2", f"FROM {name}_s2") \
        .replace("s3 AS", f"{name}_s3 AS").replace("FROM s3", f"FROM {name}_s3") \
        .replace("s4 AS", f"{name}_s4 AS").replace("FROM s4", f"FROM {name}_s4")


# Distinct arrivals, parsed corpus, valid subsets, centers and routing.
BASE = (
    "WITH arrivals AS (SELECT DISTINCT ON (seq) seq, value FROM query_lines),\n"
    "feat AS (SELECT row_number() OVER () AS rn, value FROM feature_lines),\n"
    + sparse_cte("qparsed", "arrivals", "seq") + ",\n"
    + sparse_cte("fparsed", "feat", "rn") + r""",
vq AS (SELECT seq, id AS query_id, features FROM qparsed WHERE reject_reason IS NULL),
corpus AS (SELECT rn, id, features FROM fparsed WHERE reject_reason IS NULL),
centers AS (SELECT cluster_idx AS cluster, cluster_center AS center FROM model_centers),
cnorm AS (SELECT cluster, list_sum(list_transform(center, lambda x: x * x)) AS n2 FROM centers),
csparse AS (SELECT cluster, i - 1 AS bin, center[i] AS c
            FROM centers, range(1, 4097) t(i)),
corpus_e AS (SELECT rn, e.bin AS bin, e.weight AS w FROM (SELECT rn, unnest(features) AS e FROM corpus)),
corpus_d AS (SELECT c.rn, n.cluster,
               round(n.n2 + coalesce(sum(c.w * (c.w - 2 * s.c)), 0), 9) AS sqdist
             FROM corpus_e c JOIN csparse s ON s.bin = c.bin JOIN cnorm n ON n.cluster = s.cluster
             GROUP BY c.rn, n.cluster, n.n2),
labels AS (SELECT rn, arg_min(cluster, (sqdist, cluster)) AS cluster FROM corpus_d GROUP BY rn),
vq_e AS (SELECT seq, e.bin AS bin, e.weight AS w FROM (SELECT seq, unnest(features) AS e FROM vq)),
vq_d AS (SELECT q.seq, n.cluster,
           round(n.n2 + coalesce(sum(q.w * (q.w - 2 * s.c)), 0), 9) AS sqdist
         FROM vq_e q JOIN csparse s ON s.bin = q.bin JOIN cnorm n ON n.cluster = s.cluster
         GROUP BY q.seq, n.cluster, n.n2),
probes AS (SELECT seq, cluster, sqdist,
             row_number() OVER (PARTITION BY seq ORDER BY sqdist, cluster) AS probe_rank
           FROM vq_d)
"""
)

# Probed search with nprobe 3 and top_n 9.  The overlap is summed exactly in
# decimal arithmetic on the weights as written, then rounded half up.
SEARCH_BATCH = BASE + r""",
cand AS (SELECT p.seq, c.rn, c.id FROM probes p JOIN labels l ON l.cluster = p.cluster
         JOIN corpus c ON c.rn = l.rn WHERE p.probe_rank <= 3),
shared AS (SELECT x.seq, x.rn, sum(CAST(CAST(least(q.w, h.w) AS VARCHAR) AS DECIMAL(38, 24))) AS s
           FROM cand x JOIN vq_e q ON q.seq = x.seq JOIN corpus_e h ON h.rn = x.rn AND h.bin = q.bin
           GROUP BY x.seq, x.rn),
scored AS (SELECT x.seq, x.id, CAST(round(1 - coalesce(s.s, 0), 9) AS DOUBLE)
             AS distance
           FROM cand x LEFT JOIN shared s ON s.seq = x.seq AND s.rn = x.rn)
SELECT v.seq, v.query_id, r.rank, r.id, r.distance
FROM (SELECT seq, id, distance,
        CAST(row_number() OVER (PARTITION BY seq ORDER BY distance, id) AS INTEGER) AS rank
      FROM scored QUALIFY rank <= 9) r JOIN vq v USING (seq)
"""

# Admission and reply for every distinct arrival.
QUERY_ADMIT = BASE + """
SELECT seq, id AS query_id, accepted,
       id || CASE WHEN accepted THEN ' received' ELSE ' wrong dimension' END AS ack
FROM qparsed"""

# Parsed features or reject reason for every distinct arrival.
QUERY_VALIDATE = BASE + """
SELECT seq, id AS query_id, features, reject_reason FROM qparsed"""

# Outcome counts over distinct arrivals.
QUERY_REJECT_REPORT = BASE + """
SELECT coalesce(reject_reason, 'valid') AS reason, count(*) AS n FROM qparsed GROUP BY ALL"""

# Outcome counts over all corpus lines.
FEATURE_REJECT_REPORT = BASE + """
SELECT coalesce(reject_reason, 'valid') AS reason, count(*) AS n FROM fparsed GROUP BY ALL"""

# Every corpus line parsed.
FEATURES_TEXT_SCAN = BASE + """
SELECT value, id, features, reject_reason FROM fparsed"""

# Valid corpus records whose weights do not sum to 1.
WEIGHT_SUM_CHECK = BASE + """
SELECT id, list_sum(list_transform(features, lambda e: e.weight)) AS total,
       CAST(len(features) AS INTEGER) AS n_bins
FROM corpus WHERE abs(list_sum(list_transform(features, lambda e: e.weight)) - 1) > 1e-4"""

# Ids on two or more valid records.
NAMESAKE_REPORT = BASE + """
SELECT id, count(*) AS n_rows, count(DISTINCT features) AS n_distinct
FROM corpus GROUP BY id HAVING count(*) >= 2"""

# Distinct (id, features) with copies.
CORPUS_DEDUPE = BASE + """
SELECT id, features, count(*) AS copies FROM corpus GROUP BY id, features"""

# Nearest saved center of every valid corpus record.
CLUSTER_ASSIGN = BASE + """
SELECT c.id, c.features, l.cluster FROM corpus c JOIN labels l USING (rn)"""

# Members per saved cluster, including empty ones.
CLUSTER_SIZES = BASE + """
SELECT c.cluster, count(l.rn) AS n FROM centers c LEFT JOIN labels l USING (cluster) GROUP BY c.cluster"""

# The largest cluster, lowest id on a tie.
LARGEST_CLUSTER = BASE + """,
sizes AS (SELECT c.cluster, count(l.rn) AS n FROM centers c LEFT JOIN labels l USING (cluster)
          GROUP BY c.cluster)
SELECT cluster, n FROM sizes ORDER BY n DESC, cluster LIMIT 1"""

# The three nearest centers of every valid arrival.
PROBE_CLUSTERS = BASE + """
SELECT p.seq, v.query_id, CAST(p.probe_rank AS INTEGER) AS probe_rank, p.cluster, p.sqdist
FROM probes p JOIN vq v USING (seq) WHERE p.probe_rank <= 3"""

# Corpus rows in the three probed clusters of every valid arrival.
CANDIDATE_COUNTS = BASE + """,
sizes AS (SELECT cluster, count(*) AS n FROM labels GROUP BY cluster)
SELECT v.seq, v.query_id, coalesce(sum(s.n), 0) AS candidates
FROM vq v JOIN probes p ON p.seq = v.seq AND p.probe_rank <= 3
LEFT JOIN sizes s ON s.cluster = p.cluster GROUP BY v.seq, v.query_id"""

# Probing arrivals, members and pairs per cluster.
PROBE_LOAD = BASE + """,
sizes AS (SELECT cluster, count(*) AS n FROM labels GROUP BY cluster),
probed AS (SELECT cluster, count(*) AS probes FROM probes WHERE probe_rank <= 3 GROUP BY cluster)
SELECT c.cluster, coalesce(p.probes, 0) AS probes, coalesce(s.n, 0) AS members,
       coalesce(p.probes, 0) * coalesce(s.n, 0) AS pairs
FROM centers c LEFT JOIN probed p USING (cluster) LEFT JOIN sizes s USING (cluster)"""

# Exact search over the whole corpus.
SEARCH_EXHAUSTIVE = BASE + r""",
cand AS (SELECT v.seq, c.rn, c.id FROM vq v CROSS JOIN corpus c),
shared AS (SELECT q.seq, h.rn, sum(CAST(CAST(least(q.w, h.w) AS VARCHAR) AS DECIMAL(38, 24))) AS s
           FROM vq_e q JOIN corpus_e h ON h.bin = q.bin GROUP BY q.seq, h.rn),
scored AS (SELECT x.seq, x.id, CAST(round(1 - coalesce(s.s, 0), 9) AS DOUBLE)
             AS distance
           FROM cand x LEFT JOIN shared s ON s.seq = x.seq AND s.rn = x.rn)
SELECT v.seq, v.query_id, r.rank, r.id, r.distance
FROM (SELECT seq, id, distance,
        CAST(row_number() OVER (PARTITION BY seq ORDER BY distance, id) AS INTEGER) AS rank
      FROM scored QUALIFY rank <= 9) r JOIN vq v USING (seq)
"""

# Listed paths with id and suffix, blank lines skipped.
MANIFEST_SCAN = r"""
SELECT manifest, line_no, value AS path,
       regexp_extract(value, '[^/]*$') AS id,
       lower(regexp_extract(regexp_extract(value, '[^/]*$'), '[.][^.]*$')) AS suffix
FROM manifest_lines WHERE NOT regexp_full_match(value, '\s*')"""

_NORMAL = r"regexp_replace(regexp_replace({c}, '^file:', ''), '^/+', '/')"

# Listed paths marked present when the normalised path is a file.
MANIFEST_RESOLVE = "WITH s AS (" + MANIFEST_SCAN + "),\nf AS (SELECT DISTINCT " + \
    _NORMAL.format(c="path") + " AS k FROM image_files)\n" + \
    "SELECT s.*, f.k IS NOT NULL AS present FROM s LEFT JOIN f ON f.k = " + _NORMAL.format(c="s.path")

# Normalised paths listed at least twice.
MANIFEST_DUPLICATES = "WITH s AS (" + MANIFEST_SCAN + ")\nSELECT " + _NORMAL.format(c="path") + \
    " AS path, count(*) AS n, count(DISTINCT manifest) AS manifests FROM s GROUP BY 1 HAVING count(*) >= 2"

# Files no manifest line lists.
UNLISTED_IMAGES = "SELECT " + _NORMAL.format(c="path") + " AS path, regexp_extract(path, '[^/]*$') AS id " + \
    "FROM image_files WHERE " + _NORMAL.format(c="path") + " NOT IN (SELECT " + \
    _NORMAL.format(c="value") + " FROM manifest_lines)"

# The search stream answers exactly the probed search.
SEARCH_STREAM = SEARCH_BATCH

# Query ingestion over the stream: admission, reply and validation per arrival.
QUERY_STREAM = BASE + """
SELECT seq, id AS query_id,
       id || CASE WHEN accepted THEN ' received' ELSE ' wrong dimension' END AS ack,
       reject_reason, features
FROM qparsed"""

# Result records: hits in rank order, padded with null to nine slots.
RESULT_SINK = "WITH hits AS (" + SEARCH_BATCH + "),\n" + BASE[len("WITH "):] + """,
lists AS (SELECT seq, list(id ORDER BY rank) AS ids FROM hits GROUP BY seq)
SELECT v.seq, v.query_id, coalesce(l.ids, []) AS ids,
       v.query_id || ',' || array_to_string(list_concat(coalesce(l.ids, []),
         list_transform(range(9 - len(coalesce(l.ids, []))), lambda i: 'null')), ',') || ',' AS line
FROM vq v LEFT JOIN lists l USING (seq)"""

# Running totals of the search stream.
STREAM_COUNTERS = BASE + """
SELECT 'received' AS counter, count(*) FILTER (WHERE accepted) AS n FROM qparsed
UNION ALL SELECT 'valid', count(*) FILTER (WHERE reject_reason IS NULL) FROM qparsed
UNION ALL SELECT 'returned', count(*) FILTER (WHERE reject_reason IS NULL) FROM qparsed"""

# The relay forwards every value unchanged.
STREAM_RELAY = "SELECT value FROM query_lines"

# The ten most frequent first fields over distinct arrivals.
QUERY_HOT_IDS = r"""
WITH a AS (SELECT DISTINCT ON (seq) seq, value FROM query_lines),
ids AS (SELECT string_split(regexp_replace(regexp_replace(value, '\r+$', ''), '\t+$', ''), chr(9))[1]
          AS query_id FROM a),
c AS (SELECT query_id, count(*) AS arrivals FROM ids GROUP BY query_id)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, query_id) AS INTEGER) AS rank, query_id, arrivals
FROM c ORDER BY rank LIMIT 10"""

# The stored index equals the labelled corpus.
INDEX_STORE = BASE + """
SELECT c.id, c.features, l.cluster FROM corpus c JOIN labels l USING (rn)"""

# The stored centers equal the saved model.
CENTERS_STORE = "SELECT cluster_idx AS cluster, cluster_center AS center FROM model_centers"

# Squared distance of each corpus record to its center, summed.
CLUSTER_COST = BASE + """,
d AS (SELECT c.rn, list_sum(list_transform(range(1, 4097), lambda i:
        pow(coalesce(list_extract(list_transform(list_filter(c.features, lambda e: e.bin = i - 1),
                                                 lambda e: e.weight), 1), 0) - m.center[i], 2))) AS sq
      FROM corpus c JOIN labels l USING (rn) JOIN centers m ON m.cluster = l.cluster)
SELECT sum(sq) AS cost FROM d"""

# Dense records with exactly three numbers.
DENSE_FEATURES_VALIDATE = r"""
WITH p AS (SELECT string_split(value, ',') AS f FROM dense_lines WHERE value <> ''),
n AS (SELECT f[1] AS id, f[2:] AS rest FROM p)
SELECT id, CASE WHEN len(rest) = 3 AND list_bool_and(list_transform(rest, lambda s:
         regexp_full_match(s, '\s*[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\s*')))
       THEN list_transform(rest, lambda s: CAST(regexp_replace(trim(s), '[fFdD]$', '') AS DOUBLE)) END AS vector
FROM n"""

# A manifest of every file as a file:// URI.
MANIFEST_BUILD = "SELECT 'file://' || " + _NORMAL.format(c="path") + " AS path FROM image_files"

# The k-NN graph: every distinct corpus record searched like a query.
CORPUS_KNN_GRAPH = BASE + r""",
src AS (SELECT row_number() OVER () AS sk, id AS src_id, features FROM (SELECT DISTINCT id, features FROM corpus)),
src_e AS (SELECT sk, e.bin AS bin, e.weight AS w FROM (SELECT sk, unnest(features) AS e FROM src)),
src_d AS (SELECT q.sk, n.cluster, round(n.n2 + coalesce(sum(q.w * (q.w - 2 * s.c)), 0), 9) AS sqdist
          FROM src_e q JOIN csparse s ON s.bin = q.bin JOIN cnorm n ON n.cluster = s.cluster
          GROUP BY q.sk, n.cluster, n.n2),
sprobes AS (SELECT sk, cluster FROM (SELECT sk, cluster,
              row_number() OVER (PARTITION BY sk ORDER BY sqdist, cluster) AS pr FROM src_d) WHERE pr <= 3),
cand AS (SELECT p.sk, c.rn, c.id FROM sprobes p JOIN labels l ON l.cluster = p.cluster JOIN corpus c ON c.rn = l.rn),
shared AS (SELECT x.sk, x.rn, sum(CAST(CAST(least(q.w, h.w) AS VARCHAR) AS DECIMAL(38, 24))) AS s
           FROM cand x JOIN src_e q ON q.sk = x.sk JOIN corpus_e h ON h.rn = x.rn AND h.bin = q.bin
           GROUP BY x.sk, x.rn),
scored AS (SELECT x.sk, x.id, """ + "CAST(round(1 - coalesce(s.s, 0), 9) AS DOUBLE)" + r""" AS distance
           FROM cand x LEFT JOIN shared s ON s.sk = x.sk AND s.rn = x.rn)
SELECT s.src_id, s.features AS src_features, r.rank, r.id, r.distance
FROM (SELECT sk, id, distance,
        CAST(row_number() OVER (PARTITION BY sk ORDER BY distance, id) AS INTEGER) AS rank
      FROM scored QUALIFY rank <= 9) r JOIN src s USING (sk)"""

# Id pairs in one cluster within distance 0.05.
NEAR_DUPLICATE_IDS = BASE + r""",
rows_ AS (SELECT DISTINCT c.id, c.features, l.cluster FROM corpus c JOIN labels l USING (rn)),
keyed AS (SELECT row_number() OVER () AS rk, * FROM rows_),
ke AS (SELECT rk, e.bin AS bin, e.weight AS w FROM (SELECT rk, unnest(features) AS e FROM keyed)),
pairs AS (SELECT a.rk AS ra, b.rk AS rb FROM keyed a JOIN keyed b ON a.cluster = b.cluster AND a.id < b.id),
shared AS (SELECT p.ra, p.rb, sum(CAST(CAST(least(x.w, y.w) AS VARCHAR) AS DECIMAL(38, 24))) AS s FROM pairs p
           JOIN ke x ON x.rk = p.ra JOIN ke y ON y.rk = p.rb AND y.bin = x.bin GROUP BY p.ra, p.rb),
scored AS (SELECT a.id AS id_a, b.id AS id_b, """ + "CAST(round(1 - s.s, 9) AS DOUBLE)" + r""" AS distance
           FROM shared s JOIN keyed a ON a.rk = s.ra JOIN keyed b ON b.rk = s.rb)
SELECT id_a, id_b, min(distance) AS distance FROM scored WHERE distance <= 0.05 GROUP BY id_a, id_b"""

# Query image and first nine hits of each result record, matched by base name.
RESULT_IMAGES = r"""
WITH p AS (SELECT received_at, value AS line, unnest(string_split(value, ',')) AS id,
                  generate_subscripts(string_split(value, ','), 1) - 1 AS rank FROM result_lines),
f AS (SELECT regexp_extract(path, '[^/]*$') AS id, path, content FROM image_files)
SELECT p.received_at, p.line, CAST(p.rank AS INTEGER) AS rank, p.id, f.path, f.content
FROM p LEFT JOIN f USING (id) WHERE p.rank <= 9 AND p.id <> '' AND p.id <> 'null'"""

# Recall of the probed search against the exhaustive one, per arrival.
SEARCH_RECALL = ("WITH found AS (" + SEARCH_BATCH + "),\nexact AS (" + SEARCH_EXHAUSTIVE + "),\n"
                 + BASE[len("WITH "):] + """,
fc AS (SELECT seq, id, distance, count(*) AS c FROM found GROUP BY ALL),
ec AS (SELECT seq, id, distance, count(*) AS c FROM exact GROUP BY ALL),
per AS (SELECT e.seq, sum(e.c) AS n_exact, sum(least(e.c, coalesce(f.c, 0))) AS n_hit
        FROM ec e LEFT JOIN fc f USING (seq, id, distance) GROUP BY e.seq)
SELECT v.seq, v.query_id, CAST(coalesce(n_exact, 0) AS INTEGER) AS n_exact,
       CAST(coalesce(n_hit, 0) AS INTEGER) AS n_hit,
       CASE WHEN coalesce(n_exact, 0) > 0 THEN n_hit / n_exact END AS recall
FROM vq v LEFT JOIN per USING (seq)""")

# Mean recall for several probe counts.
NPROBE_RECALL_CURVE = ("WITH exact AS (" + SEARCH_EXHAUSTIVE + "),\n" + BASE[len("WITH "):] + r""",
grid AS (SELECT * FROM (VALUES (1), (2), (3), (5), (10), (20), (75)) g(nprobe)),
cand AS (SELECT g.nprobe, p.seq, c.rn, c.id FROM probes p JOIN grid g ON p.probe_rank <= g.nprobe
         JOIN labels l ON l.cluster = p.cluster JOIN corpus c ON c.rn = l.rn),
shared AS (SELECT q.seq, h.rn, sum(CAST(CAST(least(q.w, h.w) AS VARCHAR) AS DECIMAL(38, 24))) AS s
           FROM vq_e q JOIN corpus_e h ON h.bin = q.bin GROUP BY q.seq, h.rn),
scored AS (SELECT x.nprobe, x.seq, x.id, CAST(round(1 - coalesce(s.s, 0), 9) AS DOUBLE) AS distance
           FROM cand x LEFT JOIN shared s ON s.seq = x.seq AND s.rn = x.rn),
found AS (SELECT nprobe, seq, id, distance FROM scored
          QUALIFY row_number() OVER (PARTITION BY nprobe, seq ORDER BY distance, id) <= 9),
fc AS (SELECT nprobe, seq, id, distance, count(*) AS c FROM found GROUP BY ALL),
ec AS (SELECT seq, id, distance, count(*) AS c FROM exact GROUP BY ALL),
per AS (SELECT g.nprobe, e.seq, sum(e.c) AS n_exact, sum(least(e.c, coalesce(f.c, 0))) AS n_hit
        FROM ec e CROSS JOIN grid g
        LEFT JOIN fc f ON f.nprobe = g.nprobe AND f.seq = e.seq AND f.id = e.id AND f.distance = e.distance
        GROUP BY g.nprobe, e.seq)
SELECT CAST(nprobe AS INTEGER) AS nprobe, count(*) AS queries, avg(n_hit / n_exact) AS mean_recall
FROM per WHERE n_exact > 0 GROUP BY nprobe""")

# Squared distance of every valid arrival to every center.
CENTER_DISTANCES = BASE + """
SELECT p.seq, v.query_id, p.cluster, p.sqdist FROM probes p JOIN vq v USING (seq)"""
