"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant computes, over the tables registered as views under their own
names, the same rows as the job named in its comment.  They serve as an
independent check of the Spark jobs; the jobs never run them.
"""

# Shared pieces: category dictionaries and indexed passenger features.
_DICTIONARIES = """
dict_counts AS (
  SELECT "column", value, count(*) AS "count" FROM (
    SELECT 'sex' AS "column", sex AS value FROM passengers
    UNION ALL SELECT 'ticket', ticket FROM passengers
    UNION ALL SELECT 'cabin', cabin FROM passengers
    UNION ALL SELECT 'embarked', embarked FROM passengers
  ) WHERE value IS NOT NULL GROUP BY ALL
),
dict AS (
  SELECT "column", value, "count",
         (row_number() OVER (PARTITION BY "column" ORDER BY "count" DESC, value ASC) - 1)::BIGINT AS "index"
  FROM dict_counts
),
dict_sizes AS (SELECT "column", count(*) AS n FROM dict GROUP BY ALL),
indexed AS (
  SELECT p.*,
    coalesce(ds."index", (SELECT n FROM dict_sizes WHERE "column" = 'sex'))::DOUBLE AS sexIndex,
    coalesce(dt."index", (SELECT n FROM dict_sizes WHERE "column" = 'ticket'))::DOUBLE AS ticketIndex,
    coalesce(dc."index", (SELECT n FROM dict_sizes WHERE "column" = 'cabin'))::DOUBLE AS cabinIndex,
    coalesce(de."index", (SELECT n FROM dict_sizes WHERE "column" = 'embarked'))::DOUBLE AS embarkedIndex
  FROM passengers p
  LEFT JOIN dict ds ON ds."column" = 'sex' AND ds.value = p.sex
  LEFT JOIN dict dt ON dt."column" = 'ticket' AND dt.value = p.ticket
  LEFT JOIN dict dc ON dc."column" = 'cabin' AND dc.value = p.cabin
  LEFT JOIN dict de ON de."column" = 'embarked' AND de.value = p.embarked
)"""

_FEATURES = """
  [pClass::DOUBLE, sexIndex, coalesce(age, 'NaN'::DOUBLE), sibSp::DOUBLE, parCh::DOUBLE,
   ticketIndex, coalesce(fare, 'NaN'::DOUBLE), cabinIndex, embarkedIndex]"""

# incomplete_rows_dropped: rows without NULL or NaN in any column.
INCOMPLETE_ROWS_DROPPED_SQL = """
SELECT * FROM passengers
WHERE id IS NOT NULL AND survived IS NOT NULL AND NOT isnan(survived) AND pClass IS NOT NULL
  AND name IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND sibSp IS NOT NULL AND parCh IS NOT NULL AND ticket IS NOT NULL
  AND fare IS NOT NULL AND NOT isnan(fare) AND cabin IS NOT NULL AND embarked IS NOT NULL
"""

# passenger_split: md5 of '42:<id>' against 0.8 * 2^32.
PASSENGER_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT < 3435973836
                THEN 'train' ELSE 'test' END AS split
FROM passengers
"""

# category_dictionaries
CATEGORY_DICTIONARIES_SQL = "WITH" + _DICTIONARIES + """
SELECT "column", value, "count", "index" FROM dict
"""

# category_indexes
CATEGORY_INDEXES_SQL = "WITH" + _DICTIONARIES + """
SELECT id, sexIndex, ticketIndex, cabinIndex, embarkedIndex FROM indexed
"""

# passenger_feature_vectors
PASSENGER_FEATURES_SQL = "WITH" + _DICTIONARIES + """
SELECT id, """ + _FEATURES + """ AS features FROM indexed
"""

# missing_values
MISSING_VALUES_SQL = """
SELECT 'passengers' AS "table", c AS "column", (SELECT count(*) FROM passengers) AS rows, m AS missing FROM (
  SELECT 'id' c, count(*) FILTER (WHERE id IS NULL) m FROM passengers
  UNION ALL SELECT 'survived', count(*) FILTER (WHERE survived IS NULL OR isnan(survived)) FROM passengers
  UNION ALL SELECT 'pClass', count(*) FILTER (WHERE pClass IS NULL) FROM passengers
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM passengers
  UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL) FROM passengers
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM passengers
  UNION ALL SELECT 'sibSp', count(*) FILTER (WHERE sibSp IS NULL) FROM passengers
  UNION ALL SELECT 'parCh', count(*) FILTER (WHERE parCh IS NULL) FROM passengers
  UNION ALL SELECT 'ticket', count(*) FILTER (WHERE ticket IS NULL) FROM passengers
  UNION ALL SELECT 'fare', count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) FROM passengers
  UNION ALL SELECT 'cabin', count(*) FILTER (WHERE cabin IS NULL) FROM passengers
  UNION ALL SELECT 'embarked', count(*) FILTER (WHERE embarked IS NULL) FROM passengers
)
UNION ALL
SELECT 'flowers', c, (SELECT count(*) FROM flowers), m FROM (
  SELECT 'sepal_length' c, count(*) FILTER (WHERE sepal_length IS NULL OR isnan(sepal_length)) m FROM flowers
  UNION ALL SELECT 'sepal_width', count(*) FILTER (WHERE sepal_width IS NULL OR isnan(sepal_width)) FROM flowers
  UNION ALL SELECT 'petal_length', count(*) FILTER (WHERE petal_length IS NULL OR isnan(petal_length)) FROM flowers
  UNION ALL SELECT 'petal_width', count(*) FILTER (WHERE petal_width IS NULL OR isnan(petal_width)) FROM flowers
  UNION ALL SELECT 'class', count(*) FILTER (WHERE class IS NULL) FROM flowers
)
"""

_CUTS = """
numeric AS (
  SELECT 'pClass' AS feature, pClass::DOUBLE AS x FROM passengers
  UNION ALL SELECT 'age', age FROM passengers
  UNION ALL SELECT 'sibSp', sibSp::DOUBLE FROM passengers
  UNION ALL SELECT 'parCh', parCh::DOUBLE FROM passengers
  UNION ALL SELECT 'fare', fare FROM passengers
),
value_counts AS (
  SELECT feature, x, count(*) AS cnt FROM numeric WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
),
ranked AS (
  SELECT feature, x, cnt,
         sum(cnt) OVER (PARTITION BY feature ORDER BY x) AS cum,
         sum(cnt) OVER (PARTITION BY feature) AS n
  FROM value_counts
),
cuts AS (
  SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY x) - 1)::INTEGER AS cut_index, x AS cut
  FROM ranked
  WHERE greatest(floor(16 * (cum - cnt) / n) + 1, 1) <= least(floor(16 * cum / n), 15)
)"""

# quantile_cuts: exact max_bin-16 cuts of the numeric passenger columns.
QUANTILE_CUTS_SQL = "WITH" + _CUTS + """
SELECT feature, cut_index, cut FROM cuts
"""

_BINS = _CUTS + """,
rows_numbered AS (SELECT row_number() OVER () AS rid, * FROM passengers),
long_values AS (
  SELECT rid, 0 AS pos, 'pClass' AS feature, pClass::DOUBLE AS x FROM rows_numbered
  UNION ALL SELECT rid, 1, 'age', age FROM rows_numbered
  UNION ALL SELECT rid, 2, 'sibSp', sibSp::DOUBLE FROM rows_numbered
  UNION ALL SELECT rid, 3, 'parCh', parCh::DOUBLE FROM rows_numbered
  UNION ALL SELECT rid, 4, 'fare', fare FROM rows_numbered
),
binned AS (
  SELECT v.rid, v.pos, v.feature,
         CASE WHEN v.x IS NULL OR isnan(v.x) THEN NULL
              ELSE (SELECT count(*) FROM cuts c WHERE c.feature = v.feature AND c.cut <= v.x) END::INTEGER AS bin
  FROM long_values v
)"""

# binned_features: per row the bins of pClass, age, sibSp, parCh, fare.
BINNED_FEATURES_SQL = "WITH" + _BINS + """
SELECT r.id, list(b.bin ORDER BY b.pos) AS bins
FROM rows_numbered r JOIN binned b ON b.rid = r.rid
GROUP BY r.rid, r.id
"""

# first_round_histogram: g = 0.5 - survived, h = 0.25 per (feature, bin); missing in bin -1.
FIRST_ROUND_HISTOGRAM_SQL = "WITH" + _BINS + """
SELECT b.feature, coalesce(b.bin, -1)::INTEGER AS bin, count(*) AS rows,
       sum(0.5 - r.survived) AS sum_g, sum(0.25::DOUBLE) AS sum_h
FROM binned b JOIN rows_numbered r ON r.rid = b.rid
WHERE r.survived IS NOT NULL
GROUP BY ALL
"""

# model_summary
MODEL_SUMMARY_SQL = """
SELECT m.model_id, m.objective, m.num_class, m.num_round,
       coalesce(s.trees, 0)::BIGINT AS trees, coalesce(s.nodes, 0)::BIGINT AS nodes,
       coalesce(s.leaves, 0)::BIGINT AS leaves, s.max_depth_seen::INTEGER AS max_depth_seen,
       coalesce(s.features_used, 0)::BIGINT AS features_used
FROM models m LEFT JOIN (
  SELECT model_id, count(DISTINCT (round, cls)) AS trees, count(*) AS nodes,
         count(*) FILTER (WHERE feature IS NULL) AS leaves,
         max(floor(log2(node + 1))) AS max_depth_seen, count(DISTINCT feature) AS features_used
  FROM tree_nodes GROUP BY model_id
) s USING (model_id)
"""


def _margins(model_id: int) -> str:
    """Margins of one saved model over indexed passengers, by walking every tree."""
    return "WITH RECURSIVE" + _DICTIONARIES + f""",
scored_rows AS (SELECT row_number() OVER () AS rid, id, {_FEATURES} AS x FROM indexed),
trees AS (SELECT * FROM tree_nodes WHERE model_id = {model_id}),
walk AS (
  SELECT r.rid, t.round, t.cls, 0 AS node
  FROM scored_rows r, (SELECT DISTINCT round, cls FROM trees) t
  UNION ALL
  SELECT w.rid, w.round, w.cls,
         CASE WHEN r.x[n.feature + 1] IS NULL OR isnan(r.x[n.feature + 1])
                THEN CASE WHEN n.default_left THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END
              WHEN r.x[n.feature + 1]::FLOAT < n.threshold THEN 2 * w.node + 1
              ELSE 2 * w.node + 2 END
  FROM walk w
  JOIN trees n ON n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NOT NULL
  JOIN scored_rows r ON r.rid = w.rid
),
margins AS (
  SELECT r.rid, r.id,
         (SELECT base_score FROM models WHERE model_id = {model_id}) + coalesce(sum(n.leaf), 0) AS margin
  FROM scored_rows r
  LEFT JOIN walk w ON w.rid = r.rid
  LEFT JOIN trees n ON n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NULL
  GROUP BY r.rid, r.id
)"""


# margins_only: the binary model's margin per passenger row.
BINARY_MARGIN_SQL = _margins(1001) + """
SELECT id, margin FROM margins
"""

# first_raw_element: rawPrediction[0] = -margin.
FIRST_RAW_ELEMENT_SQL = _margins(1001) + """
SELECT id, -margin AS raw FROM margins
"""

# predict_fares: the regression model's prediction per passenger row.
FARE_PREDICTION_SQL = _margins(1003) + """
SELECT id, margin AS prediction FROM margins
"""

_DENSE_ELEMENTS = """
elements AS (
  SELECT batch_id, model_id, (i - 1)::INTEGER AS pos,
         CASE WHEN v IS NULL THEN NULL
              WHEN v.type = 1 THEN v."values"
              ELSE list_transform(range(v.size), lambda j: coalesce(v."values"[list_position(v.indices, j::INTEGER)], 0.0))
         END AS vector
  FROM (SELECT batch_id, model_id, unnest(array_features) AS v, generate_subscripts(array_features, 1) AS i
        FROM vector_batches)
)"""

# flattened_vectors: one row per array element with its position and dense vector.
FLATTENED_VECTORS_SQL = "WITH" + _DENSE_ELEMENTS + """
SELECT batch_id, model_id, pos, vector FROM elements
"""

# float32_vectors: non-NULL vectors narrowed to 32-bit floats.
FLOAT32_VECTORS_SQL = "WITH" + _DENSE_ELEMENTS + """
SELECT batch_id, pos, list_transform(vector, lambda x: x::FLOAT) AS "values" FROM elements WHERE vector IS NOT NULL
"""

# store_catalog: stages of every pipeline, matched by (folder, index, uid).
STORE_CATALOG_SQL = """
WITH files AS (SELECT DISTINCT ON (path) path, line FROM saved_stages),
pipes AS (
  SELECT regexp_extract(path, '^(.*)/metadata/[^/]+$', 1) AS pipeline_path,
         json_extract_string(line, '$.uid') AS pipeline_uid,
         make_timestamp(json_extract(line, '$.timestamp')::BIGINT * 1000) AS saved_at,
         from_json(json_extract(line, '$.paramMap.stageUids'), '["VARCHAR"]') AS uids
  FROM files
  WHERE regexp_matches(path, '^(.*)/metadata/[^/]+$') AND json_valid(line)
    AND json_extract_string(line, '$.class') = 'org.apache.spark.ml.PipelineModel'
),
listed AS (
  SELECT pipeline_path, pipeline_uid, saved_at, (i - 1)::INTEGER AS stage_index, u AS stage_uid
  FROM (SELECT *, unnest(uids) AS u, generate_subscripts(uids, 1) AS i FROM pipes)
),
stages AS (
  SELECT regexp_extract(path, '^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$', 1) AS pipeline_path,
         regexp_extract(path, '^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$', 2)::INTEGER AS stage_index,
         regexp_extract(path, '^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$', 3) AS stage_uid,
         max(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.class') END) AS stage_class
  FROM files
  WHERE regexp_matches(path, '^(.*)/stages/([0-9]+)_([^/]+)/metadata/[^/]+$')
  GROUP BY ALL
)
SELECT l.pipeline_path, l.pipeline_uid, l.saved_at, l.stage_index, l.stage_uid, s.stage_class,
       CASE WHEN s.stage_class IS NULL THEN NULL
            WHEN s.stage_class LIKE '%ClassificationModel' THEN 'classifier'
            WHEN s.stage_class LIKE '%RegressionModel' THEN 'regressor'
            ELSE 'feature' END AS kind
FROM listed l LEFT JOIN stages s USING (pipeline_path, stage_index, stage_uid)
"""

# store_params: one row per stage file and parameter key, value as JSON text.
STORE_PARAMS_SQL = """
WITH files AS (
  SELECT DISTINCT ON (path) path, line FROM saved_stages
  WHERE path LIKE '%/stages/%' AND json_valid(line)
)
SELECT f.path, json_extract_string(f.line, '$.uid') AS uid, json_extract_string(f.line, '$.class') AS class,
       e.key AS param, e.value::VARCHAR AS value
FROM files f, json_each(json_extract(f.line, '$.paramMap')) e
"""

_FLOWER_ROWS = """
flower_rows AS (
  SELECT row_number() OVER () AS rid, sepal_length, sepal_width, petal_length, petal_width, class,
         [coalesce(sepal_length, 'NaN'::DOUBLE), coalesce(sepal_width, 'NaN'::DOUBLE),
          coalesce(petal_length, 'NaN'::DOUBLE), coalesce(petal_width, 'NaN'::DOUBLE)] AS x
  FROM flowers
)"""


def _class_margins(model_id: int, rows: str) -> str:
    """Per row of ``rows`` (rid, x) the list of class margins of a saved model."""
    return f""",
trees AS (SELECT * FROM tree_nodes WHERE model_id = {model_id}),
walk AS (
  SELECT r.rid, t.round, t.cls, 0 AS node
  FROM {rows} r, (SELECT DISTINCT round, cls FROM trees) t
  UNION ALL
  SELECT w.rid, w.round, w.cls,
         CASE WHEN r.x[n.feature + 1] IS NULL OR isnan(r.x[n.feature + 1])
                THEN CASE WHEN n.default_left THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END
              WHEN r.x[n.feature + 1]::FLOAT < n.threshold THEN 2 * w.node + 1
              ELSE 2 * w.node + 2 END
  FROM walk w
  JOIN trees n ON n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NOT NULL
  JOIN {rows} r ON r.rid = w.rid
),
class_sums AS (
  SELECT r.rid, k.cls,
         (SELECT base_score FROM models WHERE model_id = {model_id}) + coalesce(sum(n.leaf), 0) AS margin
  FROM {rows} r
  CROSS JOIN (SELECT range AS cls FROM range((SELECT CASE WHEN objective LIKE 'multi:%' THEN num_class ELSE 1 END FROM models WHERE model_id = {model_id}))) k
  LEFT JOIN walk w ON w.rid = r.rid AND w.cls = k.cls
  LEFT JOIN trees n ON n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NULL
  GROUP BY r.rid, k.cls
),
margins AS (SELECT rid, list(margin ORDER BY cls) AS m FROM class_sums GROUP BY rid),
softmax AS (
  SELECT rid, m, list_transform(m, lambda v: exp(v - list_max(m)) / list_sum(list_transform(m, lambda u: exp(u - list_max(m))))) AS p
  FROM margins
)"""


# score_flowers: margins, softmax probabilities and argmax class of the three-class model.
FLOWER_SCORES_SQL = "WITH RECURSIVE" + _FLOWER_ROWS + _class_margins(1002, "flower_rows") + """
SELECT f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, s.m AS rawPrediction, s.p AS probability,
       (list_position(s.p, list_max(s.p)) - 1)::DOUBLE AS prediction
FROM flower_rows f JOIN softmax s USING (rid)
"""

# score_flowers_with_thresholds: the class with the largest probability / threshold.
FLOWER_THRESHOLD_SCORES_SQL = "WITH RECURSIVE" + _FLOWER_ROWS + _class_margins(1005, "flower_rows") + """,
ratios AS (
  SELECT rid, m, p, [p[1] / 0.5, p[2] / 0.3, p[3] / 0.2] AS r FROM softmax
)
SELECT f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, s.m AS rawPrediction, s.p AS probability,
       (list_position(s.r, list_max(s.r)) - 1)::DOUBLE AS prediction
FROM flower_rows f JOIN ratios s USING (rid)
"""

# class_indexes: flower classes ranked by count, then name.
FLOWER_CLASS_INDEX_SQL = """
WITH classes AS (
  SELECT class, (row_number() OVER (ORDER BY count(*) DESC, class) - 1)::DOUBLE AS classIndex
  FROM flowers GROUP BY class
)
SELECT sepal_length, sepal_width, petal_length, petal_width, classIndex FROM flowers JOIN classes USING (class)
"""

# wrapped_vectors: features as doubles (NULL as NaN) and the one-element array holding them.
WRAPPED_VECTORS_SQL = "WITH" + _FLOWER_ROWS + """
SELECT sepal_length, sepal_width, petal_length, petal_width, class, x AS features, [x] AS array_features FROM flower_rows
"""

_PASSENGER_ROWS = """,
scored_rows AS (SELECT row_number() OVER () AS rid, id, """ + _FEATURES + """ AS x FROM indexed)"""

# score_passengers: rawPrediction [-m, m], probability [1-p, p], prediction p > 0.5.
BINARY_SCORES_SQL = "WITH RECURSIVE" + _DICTIONARIES + _PASSENGER_ROWS + _class_margins(1001, "scored_rows") + """
SELECT r.id, [-m.m[1], m.m[1]] AS rawPrediction,
       [1 - 1 / (1 + exp(-m.m[1])), 1 / (1 + exp(-m.m[1]))] AS probability,
       CASE WHEN 1 / (1 + exp(-m.m[1])) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM scored_rows r JOIN margins m USING (rid)
"""

# score_with_thresholds: class 1 exactly when p / 0.3 > (1 - p) / 0.7.
THRESHOLD_SCORES_SQL = "WITH RECURSIVE" + _DICTIONARIES + _PASSENGER_ROWS + _class_margins(1004, "scored_rows") + """
SELECT r.id, [1 - 1 / (1 + exp(-m.m[1])), 1 / (1 + exp(-m.m[1]))] AS probability,
       CASE WHEN (1 / (1 + exp(-m.m[1]))) / 0.3 > (1 - 1 / (1 + exp(-m.m[1]))) / 0.7 THEN 1.0 ELSE 0.0 END AS prediction
FROM scored_rows r JOIN margins m USING (rid)
"""

# root_splits: each numeric feature's best regularised root split from the first-round
# histogram (lambda 1, min_child_weight 1, eta 0.3); ties to the lowest cut, then missing-left.
ROOT_SPLITS_SQL = "WITH" + _BINS + """,
hist AS (
  SELECT b.feature, coalesce(b.bin, -1) AS bin, sum(0.5 - r.survived) AS g, sum(0.25::DOUBLE) AS h
  FROM binned b JOIN rows_numbered r ON r.rid = b.rid
  WHERE r.survived IS NOT NULL
  GROUP BY ALL
),
totals AS (
  SELECT feature, sum(g) AS gt, sum(h) AS ht,
         coalesce(sum(g) FILTER (WHERE bin < 0), 0) AS gm, coalesce(sum(h) FILTER (WHERE bin < 0), 0) AS hm,
         min(bin) FILTER (WHERE bin >= 0) AS first_bin
  FROM hist GROUP BY feature
),
running AS (
  SELECT feature, bin AS k,
         sum(g) OVER (PARTITION BY feature ORDER BY bin) AS gln,
         sum(h) OVER (PARTITION BY feature ORDER BY bin) AS hln
  FROM hist WHERE bin >= 0
),
candidates AS (
  SELECT * FROM running
  UNION ALL SELECT feature, 0, 0.0, 0.0 FROM totals WHERE first_bin > 0
),
sides AS (
  SELECT c.feature, c.k, cuts.cut, d.dl, t.gt, t.ht,
         c.gln + CASE WHEN d.dl THEN t.gm ELSE 0 END AS gl,
         c.hln + CASE WHEN d.dl THEN t.hm ELSE 0 END AS hl
  FROM candidates c
  JOIN cuts ON cuts.feature = c.feature AND cuts.cut_index = c.k
  JOIN totals t ON t.feature = c.feature
  CROSS JOIN (VALUES (true), (false)) d(dl)
),
scored AS (
  SELECT *, gt - gl AS gr, ht - hl AS hr,
         0.5 * (gl * gl / (hl + 1) + (gt - gl) * (gt - gl) / ((ht - hl) + 1) - gt * gt / (ht + 1)) AS gain
  FROM sides
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY gain DESC, k, dl DESC) AS r
  FROM scored WHERE hl >= 1 AND hr >= 1 AND gain > 0
)
SELECT f.feature, b.cut AS threshold, b.dl AS default_left, b.gain,
       -0.3 * b.gl / (b.hl + 1) AS left_weight, -0.3 * b.gr / (b.hr + 1) AS right_weight
FROM (SELECT DISTINCT feature FROM hist) f
LEFT JOIN (SELECT * FROM best WHERE r = 1) b USING (feature)
"""

# train_stump: one depth-one logistic tree from margin 0 (g = 0.5 - survived, h = 0.25),
# every distinct value of a feature a candidate threshold (x < t goes left).
STUMP_SQL = "WITH" + _DICTIONARIES + """,
labelled AS (
  SELECT 0.5 - survived AS g, 0.25::DOUBLE AS h, """ + _FEATURES + """ AS x FROM indexed WHERE survived IS NOT NULL
),
long_values AS (
  SELECT g, h, (i - 1) AS f, CASE WHEN isnan(v) THEN NULL ELSE v::FLOAT END AS v
  FROM (SELECT g, h, unnest(x) AS v, generate_subscripts(x, 1) AS i FROM labelled)
),
totals AS (
  SELECT f, sum(g) AS gt, sum(h) AS ht,
         coalesce(sum(g) FILTER (WHERE v IS NULL), 0) AS gm, coalesce(sum(h) FILTER (WHERE v IS NULL), 0) AS hm
  FROM long_values GROUP BY f
),
by_value AS (SELECT f, v, sum(g) AS g, sum(h) AS h FROM long_values WHERE v IS NOT NULL GROUP BY f, v),
below AS (
  SELECT f, v AS t,
         coalesce(sum(g) OVER (PARTITION BY f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gln,
         coalesce(sum(h) OVER (PARTITION BY f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hln
  FROM by_value
),
sides AS (
  SELECT b.f, b.t, d.dl, t.gt, t.ht,
         b.gln + CASE WHEN d.dl THEN t.gm ELSE 0 END AS gl,
         b.hln + CASE WHEN d.dl THEN t.hm ELSE 0 END AS hl
  FROM below b JOIN totals t USING (f) CROSS JOIN (VALUES (true), (false)) d(dl)
),
scored AS (
  SELECT *, 0.5 * (gl * gl / (hl + 1) + (gt - gl) * (gt - gl) / ((ht - hl) + 1) - gt * gt / (ht + 1)) AS gain
  FROM sides WHERE hl >= 1 AND (ht - hl) >= 1
),
best AS (
  SELECT * FROM scored WHERE gain > 0 ORDER BY gain DESC, f, t, dl DESC LIMIT 1
),
root AS (SELECT gt, ht FROM totals WHERE f = 0)
SELECT 0 AS round, 0 AS cls, 0 AS node, f::INTEGER AS feature, t AS threshold, dl AS default_left,
       NULL::DOUBLE AS leaf, gain, ht AS cover FROM best
UNION ALL SELECT 0, 0, 1, NULL, NULL, NULL, -0.3 * gl / (hl + 1), NULL, hl FROM best
UNION ALL SELECT 0, 0, 2, NULL, NULL, NULL, -0.3 * (gt - gl) / ((ht - hl) + 1), NULL, ht - hl FROM best
UNION ALL SELECT 0, 0, 0, NULL, NULL, NULL, -0.3 * gt / (ht + 1), NULL, ht FROM root WHERE NOT EXISTS (SELECT 1 FROM best)
"""

_FIELDS = r"""
  list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,"][^,]*|)', 1),
    lambda f: CASE WHEN f = '' THEN NULL
                   WHEN starts_with(f, '"') THEN replace(CASE WHEN length(f) >= 2 AND ends_with(f, '"') THEN f[2:-2] ELSE f[2:] END, '""', '"')
                   ELSE f END)"""
_DECIMAL = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER = r"'[+-]?[0-9]+'"
_WELL_FORMED = r"""'(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*'"""


def _as_double(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DECIMAL}) THEN {x}::DOUBLE END"


def _as_bigint(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INTEGER}) THEN TRY_CAST({x} AS BIGINT) END"


# flower_files: headerless flower lines under the declared nullable schema.
FLOWER_CSV_SQL = f"""
WITH fields AS (
  SELECT file, line_no, {_FIELDS} AS fs
  FROM csv_lines WHERE file LIKE 'landing/flowers/%' AND line <> ''
)
SELECT file, line_no, {_as_double('fs[1]')} AS sepal_length, {_as_double('fs[2]')} AS sepal_width,
       {_as_double('fs[3]')} AS petal_length, {_as_double('fs[4]')} AS petal_width, fs[5] AS class
FROM fields
"""

_PASSENGER_TYPED = [
    ("id", "bigint"), ("survived", "double"), ("pClass", "bigint"), ("name", "string"), ("sex", "string"),
    ("age", "double"), ("sibSp", "bigint"), ("parCh", "bigint"), ("ticket", "string"), ("fare", "double"),
    ("cabin", "string"), ("embarked", "string"),
]


def _typed(i: int, kind: str) -> str:
    x = f"fs[{i + 1}]"
    return _as_bigint(x) if kind == "bigint" else _as_double(x) if kind == "double" else x


# good_passenger_rows: well-formed 12-field passenger lines whose values parse, typed.
GOOD_PASSENGER_ROWS_SQL = f"""
WITH fields AS (
  SELECT file, line_no, line, regexp_full_match(line, {_WELL_FORMED}) AS ok, {_FIELDS} AS fs
  FROM csv_lines WHERE file LIKE 'landing/passengers/%' AND line <> ''
),
good AS (
  SELECT * FROM fields
  WHERE ok AND coalesce(fs[1], '') <> 'id' AND len(fs) = 12
    AND {' AND '.join(f"(fs[{i + 1}] IS NULL OR ({_typed(i, k)}) IS NOT NULL)" for i, (_, k) in enumerate(_PASSENGER_TYPED) if k != 'string')}
)
SELECT file, line_no, {', '.join(f"{_typed(i, k)} AS {name}" for i, (name, k) in enumerate(_PASSENGER_TYPED))}
FROM good
"""

_PASSENGER_NAMES = [name for name, _ in _PASSENGER_TYPED]

# inferred_passenger_schema: per position, bigint / double / string and the non-empty count,
# over well-formed 12-field passenger lines that are not headers.
INFERRED_SCHEMA_SQL = f"""
WITH fields AS (
  SELECT regexp_full_match(line, {_WELL_FORMED}) AS ok, {_FIELDS} AS fs
  FROM csv_lines WHERE file LIKE 'landing/passengers/%' AND line <> ''
),
usable AS (SELECT fs FROM fields WHERE ok AND coalesce(fs[1], '') <> 'id' AND len(fs) = 12),
cells AS (SELECT (i - 1)::INTEGER AS position, v FROM (SELECT unnest(fs) AS v, generate_subscripts(fs, 1) AS i FROM usable)),
stats AS (
  SELECT position, count(v) AS filled,
         count(v) FILTER (WHERE ({_as_bigint('v')}) IS NULL) AS not_int,
         count(v) FILTER (WHERE ({_as_double('v')}) IS NULL) AS not_dec
  FROM cells GROUP BY position
),
names AS (SELECT (i - 1)::INTEGER AS position, n AS name FROM (SELECT unnest({_PASSENGER_NAMES!r}) AS n, generate_subscripts({_PASSENGER_NAMES!r}, 1) AS i))
SELECT n.position, n.name,
       CASE WHEN coalesce(s.filled, 0) = 0 THEN 'string' WHEN s.not_int = 0 THEN 'bigint' WHEN s.not_dec = 0 THEN 'double' ELSE 'string' END AS type,
       coalesce(s.filled, 0)::BIGINT AS filled
FROM names n LEFT JOIN stats s USING (position)
"""

_LANDING_INDEXED = "WITH" + _DICTIONARIES + """,
landing AS (""" + GOOD_PASSENGER_ROWS_SQL.replace("\n", "\n  ") + """),
landing_indexed AS (
  SELECT l.*,
    coalesce(ds."index", (SELECT n FROM dict_sizes WHERE "column" = 'sex'))::DOUBLE AS sexIndex,
    coalesce(dt."index", (SELECT n FROM dict_sizes WHERE "column" = 'ticket'))::DOUBLE AS ticketIndex,
    coalesce(dc."index", (SELECT n FROM dict_sizes WHERE "column" = 'cabin'))::DOUBLE AS cabinIndex,
    coalesce(de."index", (SELECT n FROM dict_sizes WHERE "column" = 'embarked'))::DOUBLE AS embarkedIndex,
    ds."index" IS NULL AND l.sex IS NOT NULL AS sex_unseen, dt."index" IS NULL AND l.ticket IS NOT NULL AS ticket_unseen,
    dc."index" IS NULL AND l.cabin IS NOT NULL AS cabin_unseen, de."index" IS NULL AND l.embarked IS NOT NULL AS embarked_unseen
  FROM landing l
  LEFT JOIN dict ds ON ds."column" = 'sex' AND ds.value = l.sex
  LEFT JOIN dict dt ON dt."column" = 'ticket' AND dt.value = l.ticket
  LEFT JOIN dict dc ON dc."column" = 'cabin' AND dc.value = l.cabin
  LEFT JOIN dict de ON de."column" = 'embarked' AND de.value = l.embarked
)"""

# landing_features: passenger dictionaries applied to the good landing rows.
LANDING_FEATURES_SQL = _LANDING_INDEXED + """
SELECT file, line_no, id, """ + _FEATURES + """ AS features FROM landing_indexed
"""

# unseen_categories: per string column, landing rows, NULLs and values the dictionary lacks.
UNSEEN_CATEGORIES_SQL = _LANDING_INDEXED + """
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE unseen) AS unseen, (count(*) FILTER (WHERE unseen))::DOUBLE / count(*) AS unseen_share
FROM (
  SELECT 'sex' AS "column", sex IS NULL AS is_null, sex_unseen AS unseen FROM landing_indexed
  UNION ALL SELECT 'ticket', ticket IS NULL, ticket_unseen FROM landing_indexed
  UNION ALL SELECT 'cabin', cabin IS NULL, cabin_unseen FROM landing_indexed
  UNION ALL SELECT 'embarked', embarked IS NULL, embarked_unseen FROM landing_indexed
) GROUP BY "column"
"""

# regrouped_predictions: per distinct batch with a non-empty array, each vector scored by its
# row's model (positive-class probability or class probabilities, as 32-bit floats), in order.
_BATCH_PREDICTIONS = """
WITH RECURSIVE batches AS (SELECT DISTINCT ON (batch_id) * FROM vector_batches),
elements AS (
  SELECT batch_id, model_id, (i - 1)::INTEGER AS pos,
         CASE WHEN v IS NULL THEN NULL
              WHEN v.type = 1 THEN v."values"
              ELSE list_transform(range(v.size), lambda j: coalesce(v."values"[list_position(v.indices, j::INTEGER)], 0.0))
         END AS x
  FROM (SELECT batch_id, model_id, unnest(array_features) AS v, generate_subscripts(array_features, 1) AS i FROM batches)
),
el AS (SELECT row_number() OVER () AS rid, * FROM elements WHERE x IS NOT NULL),
walk AS (
  SELECT e.rid, t.model_id, t.round, t.cls, 0 AS node
  FROM el e JOIN (SELECT DISTINCT model_id, round, cls FROM tree_nodes) t ON t.model_id = e.model_id
  UNION ALL
  SELECT w.rid, w.model_id, w.round, w.cls,
         CASE WHEN e.x[n.feature + 1] IS NULL OR isnan(e.x[n.feature + 1])
                THEN CASE WHEN n.default_left THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END
              WHEN n.threshold IS NOT NULL AND e.x[n.feature + 1]::FLOAT < n.threshold THEN 2 * w.node + 1
              ELSE 2 * w.node + 2 END
  FROM walk w
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NOT NULL
  JOIN el e ON e.rid = w.rid
),
class_sums AS (
  SELECT e.rid, k.cls, any_value(m.base_score) + coalesce(sum(n.leaf), 0) AS margin
  FROM el e
  JOIN models m ON m.model_id = e.model_id
  JOIN (SELECT range AS cls FROM range(16)) k ON k.cls < CASE WHEN m.objective LIKE 'multi:%' THEN m.num_class ELSE 1 END
  LEFT JOIN walk w ON w.rid = e.rid AND w.cls = k.cls
  LEFT JOIN tree_nodes n ON n.model_id = w.model_id AND n.round = w.round AND n.cls = w.cls AND n.node = w.node AND n.feature IS NULL
  GROUP BY e.rid, k.cls
),
margins AS (SELECT rid, list(margin ORDER BY cls) AS m FROM class_sums GROUP BY rid),
predictions AS (
  SELECT e.batch_id, e.pos,
         CASE WHEN o.objective = 'binary:logistic' THEN [(1 / (1 + exp(-g.m[1])))::FLOAT]
              WHEN o.objective LIKE 'multi:%' THEN list_transform(g.m, lambda v: (exp(v - list_max(g.m)) / list_sum(list_transform(g.m, lambda u: exp(u - list_max(g.m)))))::FLOAT)
              ELSE [g.m[1]::FLOAT] END AS p
  FROM el e JOIN margins g USING (rid) JOIN models o ON o.model_id = e.model_id
)
,
regrouped AS (
  SELECT x.batch_id, list(p.p ORDER BY x.pos) AS arrayed_output
  FROM elements x LEFT JOIN predictions p ON p.batch_id = x.batch_id AND p.pos = x.pos
  GROUP BY x.batch_id
)"""

BATCH_PREDICTIONS_SQL = _BATCH_PREDICTIONS + """
SELECT batch_id, arrayed_output FROM regrouped
"""

# attached_predictions / scored_arrays: every batch row (repeats kept) with its predictions;
# an empty array gives [], a NULL array NULL.
ATTACHED_PREDICTIONS_SQL = _BATCH_PREDICTIONS + """
SELECT v.batch_id, v.entity_id, v.model_id, v.created_at, v.received_at, v.array_features,
       CASE WHEN v.array_features IS NULL THEN NULL
            WHEN len(v.array_features) = 0 THEN []::FLOAT[][]
            ELSE r.arrayed_output END AS arrayed_output
FROM vector_batches v LEFT JOIN regrouped r USING (batch_id)
"""

# scored_preview: the first 20 passengers by id with raw margin, probability and prediction.
SCORED_PREVIEW_SQL = "WITH RECURSIVE" + _DICTIONARIES + _PASSENGER_ROWS + _class_margins(1001, "scored_rows") + """
SELECT r.id, -m.m[1] AS raw, [1 - 1 / (1 + exp(-m.m[1])), 1 / (1 + exp(-m.m[1]))] AS probability,
       CASE WHEN 1 / (1 + exp(-m.m[1])) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM scored_rows r JOIN margins m USING (rid)
ORDER BY r.id LIMIT 20
"""

_CLASS_INDEX = """,
classes AS (
  SELECT class, (row_number() OVER (ORDER BY count(*) DESC, class) - 1)::DOUBLE AS classIndex
  FROM flowers GROUP BY class
)"""

# save_reload_feature_pipeline: flower rows with classIndex and the assembled features.
FEATURE_PIPELINE_SQL = "WITH" + _FLOWER_ROWS + _CLASS_INDEX + """
SELECT f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, f.class, c.classIndex, f.x AS features
FROM flower_rows f JOIN classes c USING (class)
"""

# recompose_and_score: classIndex, features and the three-class model's outputs.
RECOMPOSED_SCORES_SQL = "WITH RECURSIVE" + _FLOWER_ROWS + _CLASS_INDEX + _class_margins(1002, "flower_rows") + """
SELECT c.classIndex, f.x AS features, s.m AS rawPrediction, s.p AS probability,
       (list_position(s.p, list_max(s.p)) - 1)::DOUBLE AS prediction
FROM flower_rows f JOIN classes c USING (class) JOIN softmax s USING (rid)
"""

# score_batches_streaming: one row per distinct batch with its prediction array.
STREAMED_BATCH_SCORES_SQL = _BATCH_PREDICTIONS + """
SELECT b.batch_id, b.entity_id, b.model_id, b.created_at,
       CASE WHEN b.array_features IS NULL THEN NULL
            WHEN len(b.array_features) = 0 THEN []::FLOAT[][]
            ELSE r.arrayed_output END AS arrayed_output
FROM batches b LEFT JOIN regrouped r USING (batch_id)
"""

# gain_by_feature: splits, total and mean gain of every feature that a model knows.
GAIN_BY_FEATURE_SQL = """
SELECT m.model_id, m.feature, m.feature_name, count(n.node) AS splits,
       coalesce(sum(n.gain) FILTER (NOT isnan(n.gain)), 0) AS total_gain, avg(n.gain) FILTER (NOT isnan(n.gain)) AS mean_gain
FROM (SELECT model_id, unnest(feature_names) AS feature_name, (generate_subscripts(feature_names, 1) - 1)::INTEGER AS feature FROM models) m
LEFT JOIN tree_nodes n ON n.model_id = m.model_id AND n.feature = m.feature
GROUP BY ALL
"""

# scores_by_entity: batches, scored vectors and mean probabilities per entity.
SCORES_BY_ENTITY_SQL = _BATCH_PREDICTIONS + """
SELECT b.entity_id, count(DISTINCT b.batch_id) AS batches, count(p.p) AS vectors,
       count(p.p) FILTER (m.objective LIKE 'binary:%') AS binary_vectors,
       avg(p.p[1]::DOUBLE) FILTER (m.objective LIKE 'binary:%') AS mean_probability,
       count(p.p) FILTER (m.objective LIKE 'multi:%') AS multiclass_vectors,
       avg(list_max(p.p)::DOUBLE) FILTER (m.objective LIKE 'multi:%') AS mean_top_probability
FROM batches b JOIN models m USING (model_id) LEFT JOIN predictions p USING (batch_id)
GROUP BY b.entity_id
"""

# current_scores_streaming: the newest batch with a score, per entity and model.
CURRENT_SCORES_SQL = _BATCH_PREDICTIONS + """
SELECT b.entity_id, b.model_id, b.batch_id, b.created_at, r.arrayed_output
FROM batches b JOIN regrouped r USING (batch_id)
WHERE batch_id IN (SELECT batch_id FROM predictions)
QUALIFY row_number() OVER (PARTITION BY b.entity_id, b.model_id ORDER BY b.created_at DESC, b.batch_id DESC) = 1
"""

# feature_drift: shares of missing values, and the largest gap between both distribution functions.
FEATURE_DRIFT_SQL = "WITH" + _DICTIONARIES + "," + _FLOWER_ROWS + """,
passenger_rows AS (SELECT """ + _FEATURES + """ AS x FROM indexed),
sent_vectors AS (
  SELECT model_id, date_trunc('month', created_at)::DATE AS month,
         CASE WHEN v.type = 1 THEN v."values"
              ELSE list_transform(range(v.size), lambda j: coalesce(v."values"[list_position(v.indices, j::INTEGER)], 0.0))
         END AS x
  FROM (SELECT model_id, created_at, unnest(array_features) AS v FROM (SELECT DISTINCT ON (batch_id) * FROM vector_batches))
  WHERE v IS NOT NULL
),
months AS (SELECT model_id, month, count(*) AS vectors FROM sent_vectors GROUP BY ALL),
named AS (
  SELECT model_id, label_col = 'classIndex' AS flowers, unnest(feature_names) AS feature_name,
         (generate_subscripts(feature_names, 1) - 1)::INTEGER AS feature
  FROM models
),
learnt AS (
  SELECT n.model_id, n.feature, r.x[n.feature + 1] AS x FROM named n JOIN flower_rows r ON n.flowers
  UNION ALL SELECT n.model_id, n.feature, r.x[n.feature + 1] FROM named n JOIN passenger_rows r ON NOT n.flowers
),
both_sides AS (
  SELECT s.model_id, s.month, n.feature, s.x[n.feature + 1] AS x, 1 AS s, 0 AS t FROM sent_vectors s JOIN named n USING (model_id)
  UNION ALL SELECT l.model_id, m.month, l.feature, l.x, 0, 1 FROM learnt l JOIN months m USING (model_id)
),
counts AS (
  SELECT model_id, month, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x, sum(s) AS s, sum(t) AS t FROM both_sides GROUP BY ALL
),
running AS (
  SELECT model_id, month, feature, sum(s) OVER up / nullif(sum(s) OVER whole, 0) - sum(t) OVER up / nullif(sum(t) OVER whole, 0) AS gap
  FROM counts WHERE x IS NOT NULL
  WINDOW whole AS (PARTITION BY model_id, month, feature), up AS (PARTITION BY model_id, month, feature ORDER BY x)
),
gaps AS (SELECT model_id, month, feature, max(abs(gap)) AS distance FROM running GROUP BY ALL),
shares AS (
  SELECT model_id, month, feature, coalesce(sum(s) FILTER (x IS NULL), 0) / nullif(sum(s), 0) AS missing_share,
         coalesce(sum(t) FILTER (x IS NULL), 0) / nullif(sum(t), 0) AS training_missing_share
  FROM counts GROUP BY ALL
)
SELECT model_id, month, feature, n.feature_name, m.vectors, s.missing_share, s.training_missing_share, g.distance
FROM months m JOIN named n USING (model_id) LEFT JOIN shares s USING (model_id, month, feature) LEFT JOIN gaps g USING (model_id, month, feature)
"""

# pipeline_check: broken stages and required columns of every saved pipeline.
PIPELINE_CHECK_SQL = """
WITH files AS (
  SELECT path, CASE WHEN json_valid(line) THEN line END AS line,
         CASE WHEN path LIKE '%/stages/%' THEN split_part(path, '/stages/', 1) ELSE split_part(path, '/metadata/', 1) END AS pipeline_path
  FROM (SELECT DISTINCT ON (path) path, line FROM saved_stages)
),
pipes AS (
  SELECT pipeline_path, max(CASE WHEN path NOT LIKE '%/stages/%' THEN from_json(json_extract(line, '$.paramMap.stageUids'), '["VARCHAR"]') END) AS uids
  FROM files GROUP BY ALL
),
listed AS (SELECT pipeline_path, unnest(uids) AS uid, (generate_subscripts(uids, 1) - 1)::INTEGER AS i FROM pipes),
stages AS (
  SELECT l.pipeline_path, l.i, f.line,
         list_concat([json_extract_string(f.line, '$.paramMap.inputCol'), json_extract_string(f.line, '$.paramMap.featuresCol')],
                     coalesce(from_json(json_extract(f.line, '$.paramMap.inputCols'), '["VARCHAR"]'), [])) AS reads,
         [json_extract_string(f.line, '$.paramMap.' || k) FOR k IN ['outputCol', 'predictionCol', 'rawPredictionCol']] AS writes
  FROM listed l LEFT JOIN files f ON f.pipeline_path = l.pipeline_path AND f.line IS NOT NULL
       AND starts_with(f.path, l.pipeline_path || '/stages/' || l.i || '_' || l.uid || '/metadata/')
),
broken AS (
  SELECT pipeline_path, coalesce(list(i ORDER BY i) FILTER (line IS NULL), []) AS broken_stages FROM stages GROUP BY ALL
),
needed AS (
  SELECT r.pipeline_path, list(DISTINCT r.name ORDER BY r.name) AS required_columns
  FROM (SELECT pipeline_path, i, unnest(reads) AS name FROM stages) r
  WHERE r.name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stages w WHERE w.pipeline_path = r.pipeline_path AND w.i < r.i AND list_contains(w.writes, r.name))
  GROUP BY ALL
)
SELECT p.pipeline_path, len(p.uids)::INTEGER AS stages, CASE WHEN p.uids IS NOT NULL THEN coalesce(b.broken_stages, []) END AS broken_stages,
       p.uids IS NOT NULL AND len(coalesce(b.broken_stages, [])) = 0 AS complete,
       CASE WHEN complete THEN coalesce(n.required_columns, []) END AS required_columns
FROM pipes p LEFT JOIN broken b USING (pipeline_path) LEFT JOIN needed n USING (pipeline_path)
"""
