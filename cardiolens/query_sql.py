"""Plain SQL statements of what the queries return, used to test the Spark jobs.

Each statement runs on DuckDB over the tables registered as views under their
own names (``survey_lines``, ``upload_files``, ``survey_answers``,
``encoded_parts``, ``codebook``, ``embeddings``) and returns the same rows as
the Spark query of the same name. They state each rule the direct way
(row-by-row windows, full pair lists, correlated counts), which is fine for
test data and is why the library does not run them itself.

Shared fragments are common table expressions: ``points`` (valid points of the
numeric text), ``sides`` (the exact 70/30 split), ``encoded_answers`` and
``line_status`` (codebook encoding of answer sets and landed lines).
"""

from __future__ import annotations

from cardiolens.schema import CATEGORICAL_FEATURES, FEATURES, FIELDS, HISTOGRAM_BINS, NUMBER_FIELDS

# The accepted decimal form (sign, digits with optional fraction or a bare fraction, exponent).
DECIMAL_REGEX = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_FIELD_LIST = ", ".join(FIELDS)
_WIDE_FROM_V = ", ".join(f"v[{i + 1}] AS {n}" for i, n in enumerate(FIELDS))
_FEATURES_FROM_V = "[" + ", ".join(f"v[{i + 2}]" for i in range(len(FEATURES))) + "]"

# Valid points: 18 trimmed comma-separated finite decimals, label 0 or 1. Columns id, v (18 doubles).
POINTS_CTE = f"""
_tokens AS (
    SELECT point_id AS id, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS t
    FROM encoded_parts
),
_parsed AS (
    SELECT id, list_transform(t, lambda x: try_cast(x AS DOUBLE)) AS v
    FROM _tokens
    WHERE len(t) = 18
      AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '{DECIMAL_REGEX}')))
),
points AS (
    SELECT id, v FROM _parsed
    WHERE list_bool_and(list_transform(v, lambda x: isfinite(x))) AND v[1] IN (0, 1)
),
wide AS (SELECT id, {_WIDE_FROM_V} FROM points)
"""


def _tag_hash(tag: str, id_col: str = "id") -> str:
    return f"('0x' || substr(md5('{tag}:' || {id_col}::VARCHAR), 1, 8))::UBIGINT"


# The exact split: sorted by (H('split', id), id), the first floor(0.7 n + 0.5) are test.
SIDES_CTE = f"""
_ranked AS (
    SELECT id, v, {_tag_hash('split')} AS h FROM points
),
_positioned AS (
    SELECT id, v, h, row_number() OVER (ORDER BY h, id) AS position, count(*) OVER () AS n FROM _ranked
),
sides AS (
    SELECT id, v, h, position,
           CASE WHEN position <= floor(0.7::DOUBLE * n + 0.5) THEN 'test' ELSE 'train' END AS split
    FROM _positioned
),
test AS (SELECT id, v FROM sides WHERE split = 'test'),
train AS (SELECT id, v FROM sides WHERE split = 'train')
"""

# Squares of the 17 feature differences summed left to right.
_DISTANCE = "sqrt(" + " + ".join(f"(q.v[{i}] - t.v[{i}]) * (q.v[{i}] - t.v[{i}])" for i in range(2, 19)) + ")"

NEIGHBOURS_CTE = f"""
pairs AS (
    SELECT q.id AS query_id, t.id AS neighbour_id, {_DISTANCE} AS distance, t.v[1] AS label
    FROM test q, train t
),
neighbours AS (
    SELECT query_id, neighbour_id, distance, label,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank
    FROM pairs
    QUALIFY rank <= 21
),
_label_votes AS (
    SELECT query_id, label, count(*) AS votes FROM neighbours GROUP BY ALL
),
votes AS (
    SELECT query_id, arg_max(label, (votes, -label)) AS prediction, max(votes) AS votes, sum(votes) AS neighbours
    FROM _label_votes GROUP BY query_id
),
predictions AS (
    SELECT t.id, t.v[1] AS label, w.prediction FROM test t JOIN votes w ON w.query_id = t.id
)
"""

COUNTS_FROM_PREDICTIONS = """
counts AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM predictions
)
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) / ({den}) END"


# The ten metrics over a relation with bigint tp, tn, fp, fn; every zero denominator gives 0.
METRICS_SELECT = f"""
SELECT tp, tn, fp, fn,
       {_ratio('tp + tn', 'tp + tn + fp + fn::DOUBLE')} AS accuracy,
       {_ratio('tp', 'tp + fp::DOUBLE')} AS precision,
       {_ratio('tp', 'tp + fn::DOUBLE')} AS recall,
       {_ratio('2 * p * r', 'p + r')} AS f1,
       {_ratio('tn', 'tn + fp::DOUBLE')} AS specificity,
       {_ratio('tn', 'tn + fn::DOUBLE')} AS npv,
       {_ratio('fp', 'fp + tn::DOUBLE')} AS fpr,
       {_ratio('fp', 'tp + fp::DOUBLE')} AS fdr,
       {_ratio('fn', 'tp + fn::DOUBLE')} AS fnr,
       {_ratio('tp::DOUBLE * tn - fp::DOUBLE * fn',
               'sqrt((tp + fp)::DOUBLE * (tp + fn)::DOUBLE * (tn + fp)::DOUBLE * (tn + fn)::DOUBLE)')} AS mcc
FROM (
    SELECT *, {_ratio('tp', 'tp + fp::DOUBLE')} AS p, {_ratio('tp', 'tp + fn::DOUBLE')} AS r FROM counts
)
"""

# ------------------------------------------------------------------ codebook encoding

_NUMBER_GOOD = f"regexp_full_match(trim(c.value, ' '), '{DECIMAL_REGEX}')"

# Per cell (row key, position, value): code and whether it makes the row an error.
_CELL_CODES = f"""
_codebook AS (SELECT DISTINCT column_name, position, kind, raw_value, code FROM codebook),
_columns AS (SELECT DISTINCT column_name, position, kind FROM _codebook),
_fallback AS (SELECT column_name, code FROM _codebook WHERE raw_value IS NULL),
coded AS (
    SELECT c.*, k.column_name, k.kind,
        CASE WHEN c.value IS NULL THEN NULL
             WHEN k.kind = 'number' THEN CASE WHEN {_NUMBER_GOOD} THEN try_cast(trim(c.value, ' ') AS DOUBLE) END
             WHEN m.column_name IS NOT NULL THEN m.code
             ELSE f.code END AS code,
        CASE WHEN c.value IS NULL THEN false
             WHEN k.kind = 'number' THEN NOT {_NUMBER_GOOD}
             ELSE m.column_name IS NULL AND f.code IS NULL END AS is_error,
        k.kind = 'category' AND c.value IS NOT NULL AND m.column_name IS NULL AS fell_back
    FROM cells c
    JOIN _columns k ON k.position = c.position
    LEFT JOIN _codebook m ON m.column_name = k.column_name AND m.raw_value = c.value
    LEFT JOIN _fallback f ON f.column_name = k.column_name
)
"""


def _pivot(key: str) -> str:
    codes = ", ".join(f"max(code) FILTER (WHERE position = {i}) AS {n}" for i, n in enumerate(FIELDS))
    return f"""
    SELECT {key}, {codes},
           bool_or(is_error) AS is_error,
           arg_min(column_name, position) FILTER (WHERE is_error) AS error_column,
           arg_min(value, position) FILTER (WHERE is_error) AS error_value,
           arg_min(CASE WHEN kind = 'number' THEN 'bad_number' ELSE 'unknown_category' END, position)
               FILTER (WHERE is_error) AS error_reason
    FROM coded GROUP BY {key}
    """


DISTINCT_ANSWERS_CTE = "answers AS (SELECT DISTINCT * FROM survey_answers)"

ENCODED_ANSWERS_CTE = f"""
{DISTINCT_ANSWERS_CTE},
cells AS (
    SELECT response_id, version, unnest(range(18)) AS position, unnest([{_FIELD_LIST}]) AS value FROM answers
),
{_CELL_CODES},
encoded_answers AS ({_pivot('response_id, version')})
"""

# ------------------------------------------------------------------ landed lines

_QUOTED_SPLIT = (
    "list_transform(string_split(array_to_string(list_transform(string_split(text, '\"'), "
    "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '\"'), ','), "
    "lambda f: regexp_replace(replace(f, chr(1), ','), '^\"(.*)\"$', '\\1', 's'))"
)

LINE_STATUS_CTE = f"""
_landed AS (
    SELECT l.*, u.header AS _header, u.quoted AS _quoted,
           row_number() OVER (PARTITION BY l.batch_id, l.line_no ORDER BY l.line_id) AS landing
    FROM survey_lines l LEFT JOIN upload_files u ON u.batch_id = l.batch_id
),
_texts AS (
    SELECT *, regexp_replace(line, ',+$', '') AS text,
           landing = 1 AND coalesce(_header, false) AND line_no = 1 AS skip_header
    FROM _landed
),
split_lines AS (
    SELECT * EXCLUDE (text),
           CASE WHEN landing = 1 AND NOT skip_header THEN
                CASE WHEN coalesce(_quoted, false) THEN {_QUOTED_SPLIT} ELSE string_split(text, ',') END
           END AS fields
    FROM _texts
),
cells AS (
    SELECT line_id, unnest(range(18)) AS position, unnest(fields) AS value
    FROM split_lines WHERE len(fields) = 18
),
{_CELL_CODES},
encoded_lines AS ({_pivot('line_id')}),
line_status AS (
    SELECT s.*, len(s.fields) AS field_count, e.* EXCLUDE (line_id),
           CASE WHEN s.landing > 1 THEN 'redelivered'
                WHEN s.skip_header THEN 'header'
                WHEN len(s.fields) <> 18 THEN 'dropped'
                WHEN e.is_error THEN 'error'
                ELSE 'accepted' END AS status
    FROM split_lines s LEFT JOIN encoded_lines e ON e.line_id = s.line_id
),
accepted AS (
    SELECT line_id AS id, batch_id, site_id, collected_at, received_at, {_FIELD_LIST}
    FROM line_status WHERE status = 'accepted'
)
"""

_ACCEPTED_ROWS = f"SELECT id, batch_id, {_FIELD_LIST} FROM accepted"

# ------------------------------------------------------------------ statements: interchange text

READ_POINTS_SQL = f"WITH {POINTS_CTE} SELECT id, v[1] AS label, {_FEATURES_FROM_V} AS features FROM points"

READ_ENCODED_SQL = f"WITH {POINTS_CTE} SELECT * FROM wide"

ENCODED_PARTS_REJECTS_SQL = f"""
WITH _tok AS (
    SELECT point_id, part_name, line_no, line,
           list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS t
    FROM encoded_parts
),
_checked AS (
    SELECT *, len(t)::INT AS token_count,
           list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '{DECIMAL_REGEX}')
                                        AND isfinite(try_cast(x AS DOUBLE)))) AS numeric
    FROM _tok
)
SELECT point_id, part_name, line_no, token_count,
       CASE WHEN trim(line, ' ') = '' THEN 'empty'
            WHEN token_count <> 18 THEN 'width'
            WHEN NOT numeric THEN 'not_number'
            WHEN try_cast(t[1] AS DOUBLE) NOT IN (0, 1) THEN 'label' END AS reason
FROM _checked
WHERE reason IS NOT NULL
"""

# ------------------------------------------------------------------ statements: profiles

CLASS_BALANCE_SQL = f"""
WITH {POINTS_CTE},
s AS (SELECT count(*) FILTER (WHERE v[1] = 1) AS yes, count(*) AS n FROM points)
SELECT 'Yes' AS class, yes AS count FROM s
UNION ALL
SELECT 'No' AS class, n - yes AS count FROM s
"""


def _histogram_sql(columns: dict[str, int]) -> str:
    spec = ", ".join(f"('{c}', {FIELDS.index(c) + 1}, {b})" for c, b in columns.items())
    return f"""
WITH {POINTS_CTE},
spec(feature, idx, bins) AS (VALUES {spec}),
vals AS (SELECT s.feature, s.bins, p.id, p.v[s.idx] AS x FROM points p, spec s),
rng AS (SELECT s.feature, s.bins, min(x) AS lo, max(x) AS hi
        FROM spec s LEFT JOIN vals USING (feature, bins) GROUP BY ALL),
edges AS (SELECT feature, bins, lo, hi, i, lo + (hi - lo) * i / bins AS edge
          FROM rng, range(0, 61) r(i) WHERE i <= bins),
binned AS (
    SELECT v.feature, v.id,
           CASE WHEN r.hi = r.lo THEN 0
                ELSE (SELECT count(*) FROM edges e
                      WHERE e.feature = v.feature AND e.i BETWEEN 1 AND e.bins - 1 AND e.edge < v.x) END AS bin
    FROM vals v JOIN rng r USING (feature)
),
counts AS (SELECT feature, bin, count(*) AS count FROM binned GROUP BY ALL)
SELECT e.feature, e.i::INT AS bin, e.edge AS lower, e2.edge AS upper, coalesce(c.count, 0) AS count
FROM edges e
JOIN edges e2 ON e2.feature = e.feature AND e2.i = e.i + 1
LEFT JOIN counts c ON c.feature = e.feature AND c.bin = e.i
WHERE e.i < e.bins
"""


HISTOGRAMS_SQL = _histogram_sql(HISTOGRAM_BINS)
HIST_BMI_SQL = _histogram_sql({"bmi": HISTOGRAM_BINS["bmi"]})
HIST_PHYSICAL_HEALTH_SQL = _histogram_sql({"physicalHealth": HISTOGRAM_BINS["physicalHealth"]})
HIST_MENTAL_HEALTH_SQL = _histogram_sql({"mentalHealth": HISTOGRAM_BINS["mentalHealth"]})
HIST_SLEEP_SQL = _histogram_sql({"sleep": HISTOGRAM_BINS["sleep"]})
HIST_AGE_SQL = _histogram_sql({"age": HISTOGRAM_BINS["age"]})
HIST_RACE_SQL = _histogram_sql({"race": HISTOGRAM_BINS["race"]})
HIST_GENERAL_HEALTH_SQL = _histogram_sql({"generalHealth": HISTOGRAM_BINS["generalHealth"]})


def _pearson(a: str, b: str) -> str:
    return (
        f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
        f"ELSE covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END"
    )


LABEL_CORRELATIONS_SQL = f"""
WITH {POINTS_CTE},
f(feature, position) AS (VALUES {", ".join(f"('{n}', {i + 1})" for i, n in enumerate(FEATURES))})
SELECT f.feature, f.position::INT AS position, {_pearson('p.v[1]', 'p.v[f.position + 1]')} AS correlation
FROM f LEFT JOIN points p ON true
GROUP BY f.feature, f.position
"""

CORRELATION_MATRIX_SQL = f"""
WITH {POINTS_CTE},
f(name, idx) AS (VALUES {", ".join(f"('{n}', {i + 1})" for i, n in enumerate(FIELDS))})
SELECT a.name AS a, b.name AS b, {_pearson('p.v[a.idx]', 'p.v[b.idx]')} AS correlation
FROM f a JOIN f b ON a.idx < b.idx, points p
GROUP BY a.name, b.name
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {POINTS_CTE},
f(name, idx) AS (VALUES {", ".join(f"('{n}', {i + 1})" for i, n in enumerate(FIELDS))})
SELECT f.name AS column, (f.idx - 1)::INT AS position, count(p.id) AS count,
       min(p.v[f.idx]) AS min, max(p.v[f.idx]) AS max, avg(p.v[f.idx]) AS mean,
       stddev_samp(p.v[f.idx]) AS stddev, count(*) FILTER (WHERE p.v[f.idx] = 0) AS zeros
FROM f LEFT JOIN points p ON true
GROUP BY f.name, f.idx
"""

LABEL_RATE_BY_ANSWER_SQL = f"""
WITH {POINTS_CTE},
f(feature, idx) AS (VALUES {", ".join(f"('{n}', {FIELDS.index(n) + 1})" for n in CATEGORICAL_FEATURES)})
SELECT f.feature, p.v[f.idx] AS code, count(*) AS points, count(*) FILTER (WHERE p.v[1] = 1) AS positives,
       count(*) FILTER (WHERE p.v[1] = 1) / count(*)::DOUBLE AS rate
FROM f, points p
GROUP BY ALL
"""

DUPLICATE_RESPONDENTS_SQL = f"""
WITH {POINTS_CTE}
SELECT min(id) AS first_id, count(*) AS points, list(id ORDER BY id) AS ids, any_value(v[1]) AS label
FROM points GROUP BY v HAVING count(*) >= 2
"""

# ------------------------------------------------------------------ statements: splits

SHUFFLE_ROWS_SQL = f"WITH {POINTS_CTE}, {SIDES_CTE} SELECT id, h::BIGINT AS h, position FROM sides"

SPLIT_EXACT_SQL = f"WITH {POINTS_CTE}, {SIDES_CTE} SELECT id, split FROM sides"

SPLIT_RANDOM_SQL = f"""
WITH {POINTS_CTE}
SELECT id, CASE WHEN {_tag_hash('lr')} % 100 < 80 THEN 'train' ELSE 'test' END AS split FROM points
"""

FEATURE_STANDARDIZATION_SQL = f"""
WITH {POINTS_CTE},
tr AS (SELECT * FROM points WHERE {_tag_hash('lr')} % 100 < 80),
f(feature, position) AS (VALUES {", ".join(f"('{n}', {i + 1})" for i, n in enumerate(FEATURES))})
SELECT f.feature, f.position::INT AS position, count(tr.id) AS count,
       avg(tr.v[f.position + 1]) AS mean, stddev_samp(tr.v[f.position + 1]) AS stddev
FROM f LEFT JOIN tr ON true
GROUP BY f.feature, f.position
"""

# ------------------------------------------------------------------ statements: nearest neighbours

_KNN = f"WITH {POINTS_CTE}, {SIDES_CTE}, {NEIGHBOURS_CTE}"

KNN_NEIGHBOURS_SQL = f"{_KNN} SELECT query_id, rank::INT AS rank, neighbour_id, distance, label FROM neighbours"

MAJORITY_VOTE_SQL = f"{_KNN} SELECT query_id, prediction, votes, neighbours FROM votes"

KNN_CLASSIFY_SQL = f"{_KNN} SELECT id, label, prediction FROM predictions"

TAG_OUTCOMES_SQL = f"""{_KNN}
SELECT id, label, prediction,
       CASE WHEN label = 1 AND prediction = 1 THEN 'TP' WHEN label = 0 AND prediction = 0 THEN 'TN'
            WHEN label = 0 AND prediction = 1 THEN 'FP' WHEN label = 1 AND prediction = 0 THEN 'FN' END AS outcome
FROM predictions
"""

CONFUSION_COUNTS_SQL = f"{_KNN}, {COUNTS_FROM_PREDICTIONS} SELECT tp, tn, fp, fn FROM counts"

KNN_REPORT_SQL = f"{_KNN}, {COUNTS_FROM_PREDICTIONS} {METRICS_SELECT}"

_SCALED_V = "[v[1], " + ", ".join(
    f"CASE WHEN s.d{i} > 0 THEN (v[{i}] - s.m{i}) / s.d{i} ELSE 0.0 END" for i in range(2, 19)
) + "]"
_TRAIN_MOMENTS = ", ".join(f"avg(v[{i}]) AS m{i}, stddev_samp(v[{i}]) AS d{i}" for i in range(2, 19))

# The exact split with every feature scaled by the train side's mean and sample deviation.
SCALED_SIDES_CTE = f"""
_raw_sides AS (SELECT * FROM sides),
_moments AS (SELECT {_TRAIN_MOMENTS} FROM _raw_sides WHERE split = 'train'),
test AS (SELECT id, {_SCALED_V} AS v FROM _raw_sides, _moments s WHERE split = 'test'),
train AS (SELECT id, {_SCALED_V} AS v FROM _raw_sides, _moments s WHERE split = 'train')
"""

KNN_REPORT_STANDARDIZED_SQL = (
    f"WITH {POINTS_CTE}, {SIDES_CTE.split('test AS')[0].rstrip().rstrip(',')}, {SCALED_SIDES_CTE}, "
    f"{NEIGHBOURS_CTE}, {COUNTS_FROM_PREDICTIONS} {METRICS_SELECT}"
)

KNN_K_SWEEP_SQL = f"""{_KNN},
ks AS (SELECT k FROM range(1, 22, 2) r(k)),
per_k AS (
    SELECT ks.k, n.query_id, count(*) FILTER (WHERE n.label = 1) AS pos, count(*) AS cnt
    FROM ks JOIN neighbours n ON n.rank <= ks.k GROUP BY ALL
),
pred AS (
    SELECT p.k, t.v[1] AS label, CASE WHEN 2 * p.pos > p.cnt THEN 1.0 ELSE 0.0 END AS prediction
    FROM per_k p JOIN test t ON t.id = p.query_id
),
counts AS (
    SELECT k, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM pred GROUP BY k
)
SELECT k::INT AS k, tp, tn, fp, fn,
       {_ratio('tp + tn', 'tp + tn + fp + fn::DOUBLE')} AS accuracy,
       {_ratio('tp::DOUBLE * tn - fp::DOUBLE * fn',
               'sqrt((tp + fp)::DOUBLE * (tp + fn)::DOUBLE * (tn + fp)::DOUBLE * (tn + fn)::DOUBLE)')} AS mcc
FROM counts
"""

KNN_CLASSIFY_EMBEDDINGS_SQL = f"""
WITH _cand AS (
    SELECT vec_id AS id, label, list_transform(embedding, lambda x: x::DOUBLE) AS e
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
),
_width AS (SELECT len(e) AS w FROM _cand GROUP BY ALL ORDER BY count(*) DESC, w LIMIT 1),
usable AS (SELECT c.* FROM _cand c, _width WHERE len(c.e) = _width.w),
_pos AS (
    SELECT id, label, e, row_number() OVER (ORDER BY {_tag_hash('split')}, id) AS position, count(*) OVER () AS n
    FROM usable
),
test AS (SELECT * FROM _pos WHERE position <= floor(0.7::DOUBLE * n + 0.5)),
train AS (SELECT * FROM _pos WHERE position > floor(0.7::DOUBLE * n + 0.5)),
nb AS (
    SELECT q.id AS query_id, t.label,
           row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.e, t.e), t.id) AS rank
    FROM test q, train t
    QUALIFY rank <= 21
),
lv AS (SELECT query_id, label, count(*) AS votes FROM nb GROUP BY ALL)
SELECT t.id AS vec_id, t.label::INT AS label, arg_max(lv.label, (lv.votes, -lv.label))::INT AS prediction
FROM test t JOIN lv ON lv.query_id = t.id
GROUP BY t.id, t.label
"""

# ------------------------------------------------------------------ statements: answer sets


def _encode_answer_columns(columns: tuple[str, ...] | list[str]) -> str:
    picked = ", ".join(f"max(code) FILTER (WHERE column_name = '{c}') AS {c}" for c in columns)
    return f"WITH {ENCODED_ANSWERS_CTE} SELECT response_id, version, {picked} FROM coded GROUP BY response_id, version"


ENCODE_FLAGS_SQL = f"""
WITH {DISTINCT_ANSWERS_CTE}
SELECT response_id, version,
       {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 'Yes' THEN 1.0 ELSE 0.0 END AS {c}"
                  for c in ("heartDisease", "smoking", "alcohol", "stroke", "diffWalking", "activity",
                            "asthma", "kidneyDisease", "skinCancer"))}
FROM answers
"""

ENCODE_SEX_SQL = f"""
WITH {DISTINCT_ANSWERS_CTE}
SELECT response_id, version, CASE WHEN sex IS NULL THEN NULL WHEN sex = 'Male' THEN 1.0 ELSE 0.0 END AS sex
FROM answers
"""

ENCODE_AGE_SQL = _encode_answer_columns(["age"])
ENCODE_RACE_SQL = _encode_answer_columns(["race"])
ENCODE_GENERAL_HEALTH_SQL = _encode_answer_columns(["generalHealth"])
CAST_NUMERIC_SQL = _encode_answer_columns(list(NUMBER_FIELDS))

ENCODE_DIABETIC_SQL = f"""
WITH {ENCODED_ANSWERS_CTE}
SELECT response_id, version, code AS diabetic, NOT is_error AS valid FROM coded WHERE column_name = 'diabetic'
"""

NUMERIC_PARSE_REJECTS_SQL = f"""
WITH {ENCODED_ANSWERS_CTE}
SELECT response_id, version, column_name AS column, value FROM coded WHERE kind = 'number' AND is_error
"""

ENCODE_TABLE_SQL = f"WITH {ENCODED_ANSWERS_CTE} SELECT response_id, version, {_FIELD_LIST} FROM encoded_answers WHERE NOT is_error"

UNKNOWN_ANSWER_REPORT_SQL = f"""
WITH {ENCODED_ANSWERS_CTE}
SELECT column_name AS column, value, count(*) AS rows, count(DISTINCT response_id) AS responses, any_value(code) AS fallback_code
FROM coded WHERE fell_back GROUP BY column_name, value
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {ENCODED_ANSWERS_CTE}
SELECT response_id, version, heartDisease AS label, [{", ".join(FEATURES)}] AS features
FROM encoded_answers
WHERE NOT is_error AND {" AND ".join(f"{c} IS NOT NULL" for c in FIELDS)}
"""

LATEST_ANSWERS_SQL = """
SELECT DISTINCT * FROM survey_answers QUALIFY version = max(version) OVER (PARTITION BY response_id)
"""

ANSWER_CORRECTIONS_SQL = f"""
WITH {DISTINCT_ANSWERS_CTE},
prev AS (
    SELECT *, lag(version) OVER w AS previous_version, lag(submitted_at) OVER w AS previous_submitted,
           {", ".join(f"lag({c}) OVER w AS p_{c}" for c in FIELDS)}
    FROM answers WINDOW w AS (PARTITION BY response_id ORDER BY version)
)
SELECT response_id, version, previous_version,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in FIELDS)}],
                   lambda x: x IS NOT NULL) AS changed,
       (epoch_us(submitted_at) - epoch_us(previous_submitted)) / 3600000000.0 AS hours_between
FROM prev WHERE previous_version IS NOT NULL
"""

MERGE_ANSWERS_INTO_ENCODED_SQL = f"""
WITH {ENCODED_ANSWERS_CTE}
SELECT response_id, version, {_FIELD_LIST} FROM encoded_answers
QUALIFY version = max(version) OVER (PARTITION BY response_id) AND NOT is_error
"""

# ------------------------------------------------------------------ statements: landed lines

DROP_REDELIVERED_LINES_SQL = """
SELECT * FROM survey_lines QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY line_id) = 1
"""

READ_SURVEY_LINES_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT line_id AS id, batch_id, {", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(FIELDS))}
FROM line_status WHERE field_count = 18
"""

REJECTED_SURVEY_LINES_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT line_id AS id, batch_id, line_no, field_count::INT AS field_count,
       CASE WHEN status = 'dropped' THEN 'field_count' ELSE error_reason END AS reason,
       error_column AS column, error_value AS value
FROM line_status WHERE status IN ('dropped', 'error')
"""

PREPARE_AND_PROFILE_SQL = f"WITH {LINE_STATUS_CTE} {_ACCEPTED_ROWS}"
INCREMENTAL_INGEST_BATCHES_SQL = PREPARE_AND_PROFILE_SQL
STREAM_ENCODE_LINES_SQL = PREPARE_AND_PROFILE_SQL

WRITE_ENCODED_TEXT_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT id, concat_ws(', ', {", ".join(f"{c}::VARCHAR" for c in FIELDS)}) AS line FROM accepted
"""

CLASS_BALANCE_BY_SITE_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT site_id, count(*) AS rows, count(*) FILTER (WHERE heartDisease = 1) AS yes,
       count(*) FILTER (WHERE heartDisease <> 1) AS no,
       count(*) FILTER (WHERE heartDisease = 1) / count(*)::DOUBLE AS yes_share
FROM accepted GROUP BY site_id
"""

SITE_INGEST_QUALITY_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT site_id, date_trunc('month', received_at)::DATE AS month, count(*) AS landed,
       count(*) FILTER (WHERE status = 'redelivered') AS redelivered,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'dropped') AS dropped,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'accepted') AS accepted
FROM line_status GROUP BY ALL
"""

SITE_LABEL_DRIFT_SQL = f"""
WITH {LINE_STATUS_CTE},
per_site AS (
    SELECT site_id, date_trunc('month', received_at)::DATE AS month, count(*) AS rows,
           count(*) FILTER (WHERE heartDisease = 1) AS yes
    FROM accepted GROUP BY ALL
),
rated AS (
    SELECT *, yes / rows::DOUBLE AS rate, sum(yes) OVER (PARTITION BY month) / sum(rows) OVER (PARTITION BY month) AS all_rate
    FROM per_site
)
SELECT site_id, month, rows, yes, rate, all_rate, rate - all_rate AS rate_diff,
       CASE WHEN all_rate > 0 AND all_rate < 1 THEN (rate - all_rate) / sqrt(all_rate * (1 - all_rate) / rows) END AS z
FROM rated
"""

STREAM_REJECTS_BY_HOUR_SQL = f"""
WITH {LINE_STATUS_CTE}
SELECT site_id, date_trunc('hour', received_at) AS hour,
       CASE WHEN status = 'dropped' THEN 'field_count' ELSE error_reason END AS reason, count(*) AS lines
FROM line_status WHERE status IN ('dropped', 'error') GROUP BY ALL
"""

# A row is late when collected more than 7 days before the latest collection among rows received earlier.
_LATENESS = f"""
{LINE_STATUS_CTE},
timed AS (
    SELECT *, collected_at < max(collected_at) OVER (
                  ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
              ) - INTERVAL 7 DAY AS late
    FROM accepted WHERE collected_at IS NOT NULL
)
"""

STREAM_DAILY_CLASS_BALANCE_SQL = f"""
WITH {_LATENESS}
SELECT collected_at::DATE AS day, count(*) AS rows, count(*) FILTER (WHERE heartDisease = 1) AS yes,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE late AND heartDisease = 1) AS late_yes
FROM timed GROUP BY ALL
"""

STREAM_SLIDING_SITE_COUNTS_SQL = f"""
WITH {_LATENESS},
kept AS (SELECT * FROM timed WHERE late IS NOT true),
win AS (
    SELECT site_id, heartDisease,
           time_bucket(INTERVAL 15 MINUTE, collected_at) - INTERVAL 15 MINUTE * unnest(range(4)) AS window_start
    FROM kept
)
SELECT site_id, window_start, count(*) AS rows, count(*) FILTER (WHERE heartDisease = 1) AS yes
FROM win GROUP BY ALL
"""

STREAM_COLLECTION_SESSIONS_SQL = f"""
WITH {_LATENESS},
kept AS (SELECT * FROM timed WHERE late IS NOT true),
gaps AS (
    SELECT *, coalesce(collected_at - lag(collected_at) OVER w >= INTERVAL 30 MINUTE, true) AS opens
    FROM kept WINDOW w AS (PARTITION BY site_id ORDER BY collected_at)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id ORDER BY collected_at) AS session FROM gaps)
SELECT site_id, min(collected_at) AS session_start, max(collected_at) AS last_at, count(*) AS rows,
       count(*) FILTER (WHERE heartDisease = 1) AS yes
FROM numbered GROUP BY site_id, session
"""

STREAM_UPLOAD_COMPLETION_SQL = """
WITH landed AS (
    SELECT l.batch_id, l.line_no, min(l.received_at) AS landed_at
    FROM survey_lines l LEFT JOIN upload_files u USING (batch_id)
    WHERE u.batch_id IS NULL OR (abs(epoch_us(l.received_at) - epoch_us(u.uploaded_at)) <= 2592000000000
                                 AND NOT (u.header AND l.line_no = 1))
    GROUP BY ALL
),
counted AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY landed_at) AS n FROM landed),
files AS (
    SELECT batch_id, u.batch_id IS NOT NULL AS listed, uploaded_at, declared_rows
    FROM (SELECT batch_id FROM upload_files UNION SELECT batch_id FROM survey_lines) LEFT JOIN upload_files u USING (batch_id)
),
totals AS (
    SELECT f.batch_id, f.listed, f.uploaded_at, f.declared_rows, count(c.n) AS landed_lines,
           min(c.landed_at) FILTER (WHERE c.n >= f.declared_rows) AS complete_at
    FROM files f LEFT JOIN counted c ON c.batch_id = f.batch_id GROUP BY ALL
)
SELECT batch_id, uploaded_at, landed_lines, complete_at,
       CASE WHEN NOT listed THEN 'unlisted' WHEN landed_lines = 0 THEN 'missing' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN complete_at IS NOT NULL THEN 'complete' ELSE 'incomplete' END AS status
FROM totals
"""

MANIFEST_RECONCILIATION_SQL = """
WITH per_batch AS (
    SELECT batch_id, min(site_id) AS line_site, count(DISTINCT line_no) AS lines,
           bool_or(line_no = 1) AS first_landed, count(DISTINCT received_at) AS deliveries
    FROM survey_lines GROUP BY batch_id
),
both_sides AS (
    SELECT coalesce(u.batch_id, b.batch_id) AS batch_id, coalesce(u.site_id, b.line_site) AS site_id,
           u.declared_rows, u.batch_id IS NOT NULL AS listed, b.batch_id IS NOT NULL AS has_lines,
           coalesce(b.lines, 0) - CASE WHEN u.header AND b.first_landed THEN 1 ELSE 0 END AS landed_lines,
           coalesce(b.deliveries, 0) AS deliveries
    FROM upload_files u FULL JOIN per_batch b ON b.batch_id = u.batch_id
)
SELECT batch_id, site_id, declared_rows, landed_lines, deliveries,
       CASE WHEN NOT listed THEN 'unlisted' WHEN NOT has_lines THEN 'missing'
            WHEN declared_rows IS NULL THEN 'unchecked'
            WHEN landed_lines < declared_rows THEN 'short' WHEN landed_lines > declared_rows THEN 'long'
            ELSE 'ok' END AS status
FROM both_sides
"""

UPLOAD_LAG_BY_SITE_SQL = """
WITH last_collected AS (
    SELECT batch_id, max(collected_at) AS collected FROM survey_lines WHERE collected_at IS NOT NULL GROUP BY batch_id
),
files AS (
    SELECT u.site_id, (epoch_us(u.uploaded_at) - epoch_us(c.collected)) / 3600000000.0 AS lag
    FROM upload_files u JOIN last_collected c ON c.batch_id = u.batch_id
)
SELECT site_id, count(*) AS files, quantile_disc(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag > 48) AS late_files
FROM files GROUP BY site_id
"""

# ------------------------------------------------------------------ statements: uploads against other data

FEATURE_DRIFT_SQL = f"""
WITH {POINTS_CTE}, {LINE_STATUS_CTE},
names(feature, position) AS (VALUES {", ".join(f"('{n}', {i})" for i, n in enumerate(FIELDS))}),
old_values AS (SELECT unnest(range(18)) AS position, unnest(v) AS x FROM points),
new_values AS (SELECT unnest(range(18)) AS position, unnest([{_FIELD_LIST}]) AS x FROM accepted),
n AS (SELECT (SELECT count(*) FROM points) AS o, (SELECT count(*) FROM accepted) AS n),
xs AS (SELECT position, x, count(*) FILTER (WHERE is_old) AS o, count(*) FILTER (WHERE NOT is_old) AS n
       FROM (SELECT *, true AS is_old FROM old_values UNION ALL SELECT *, false FROM new_values) GROUP BY ALL),
reached AS (SELECT position, sum(o) OVER w AS o, sum(n) OVER w AS n FROM xs WINDOW w AS (PARTITION BY position ORDER BY x)),
farthest AS (SELECT r.position, max(abs(r.o / n.o::DOUBLE - r.n / n.n::DOUBLE)) AS distance FROM reached r, n GROUP BY r.position)
SELECT names.feature, names.position::INT AS position, n.o AS old_rows, n.n AS new_rows,
       (SELECT avg(x) FROM old_values v WHERE v.position = names.position) AS old_mean,
       (SELECT avg(x) FROM new_values v WHERE v.position = names.position) AS new_mean,
       f.distance
FROM names CROSS JOIN n LEFT JOIN farthest f ON f.position = names.position
"""

RECOVER_BORDERLINE_LINES_SQL = f"""
WITH {LINE_STATUS_CTE.split('cells AS')[0]}
broken AS (
    SELECT line_id, batch_id, fields FROM split_lines
    WHERE len(fields) = 19 AND fields[12] || ',' || fields[13] IN ('No, borderline diabetes', '"No, borderline diabetes"')
),
cells AS (
    SELECT line_id, unnest(range(18)) AS position,
           unnest(fields[1:11] || ['No, borderline diabetes'] || fields[14:19]) AS value
    FROM broken
),
{_CELL_CODES},
repaired AS ({_pivot('line_id')})
SELECT r.line_id AS id, b.batch_id, {_FIELD_LIST} FROM repaired r JOIN broken b USING (line_id) WHERE NOT r.is_error
"""

CHECK_UPLOADS_ON_ARRIVAL_SQL = f"""
WITH {LINE_STATUS_CTE},
files AS (
    SELECT u.batch_id, u.site_id, u.uploaded_at, count(*) AS rows, count(*) FILTER (WHERE heartDisease = 1) AS yes
    FROM accepted a JOIN upload_files u USING (batch_id) GROUP BY ALL
),
sites AS (SELECT DISTINCT uploaded_at FROM files),
latest AS (
    SELECT t.uploaded_at, a.response_id, arg_max(a.site_id, a.version) AS site_id,
           arg_max(coalesce(a.heartDisease, ''), a.version) AS answer, arg_max(a.heartDisease IS NULL, a.version) AS unknown
    FROM sites t JOIN survey_answers a ON a.received_at <= t.uploaded_at GROUP BY ALL
),
known AS (
    SELECT uploaded_at, site_id, count(*) AS known, count(*) FILTER (WHERE answer IN
           (SELECT raw_value FROM codebook WHERE column_name = 'heartDisease' AND code = 1)) AS known_yes
    FROM latest WHERE NOT unknown GROUP BY ALL
)
SELECT f.batch_id, f.site_id, f.rows, f.yes, coalesce(k.known, 0) AS known, coalesce(k.known_yes, 0) AS known_yes,
       f.yes / f.rows::DOUBLE - k.known_yes / k.known::DOUBLE AS gap
FROM files f LEFT JOIN known k ON k.uploaded_at = f.uploaded_at AND k.site_id = f.site_id
"""

OVERLAPPING_UPLOADS_SQL = f"""
WITH {LINE_STATUS_CTE},
usable AS (
    SELECT u.site_id, a.batch_id, a.collected_at, a.received_at, l.line
    FROM accepted a JOIN upload_files u USING (batch_id) JOIN survey_lines l ON l.line_id = a.id
),
spans AS (
    SELECT site_id, batch_id, min(collected_at) AS first, max(collected_at) AS last
    FROM usable WHERE collected_at <= received_at GROUP BY ALL
),
texts AS (SELECT DISTINCT batch_id, line FROM usable)
SELECT a.site_id, a.batch_id, b.batch_id AS other_batch_id,
       (epoch_us(least(a.last, b.last)) - epoch_us(greatest(a.first, b.first))) / 3600000000.0 AS overlap_hours,
       (SELECT count(*) FROM texts x JOIN texts y ON x.line = y.line WHERE x.batch_id = a.batch_id AND y.batch_id = b.batch_id) AS shared_lines
FROM spans a JOIN spans b ON a.site_id = b.site_id AND a.batch_id < b.batch_id AND a.first <= b.last AND b.first <= a.last
"""

LABEL_RATE_CUBE_SQL = f"""
WITH {LINE_STATUS_CTE},
months AS (SELECT *, date_trunc('month', collected_at)::DATE AS month FROM accepted),
answers AS (
    SELECT site_id, month, heartDisease, unnest([{", ".join(f"'{n}'" for n in CATEGORICAL_FEATURES)}]) AS feature,
           unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS code
    FROM months
),
both_kinds AS (
    SELECT grouping(site_id) = 0 AS by_site, grouping(month) = 0 AS by_month, true AS by_answer, site_id, month, feature, code,
           count(*) AS lines, count(*) FILTER (WHERE heartDisease = 1) AS yes
    FROM answers GROUP BY GROUPING SETS ((site_id, month, feature, code), (site_id, feature, code), (month, feature, code), (feature, code))
    UNION ALL
    SELECT grouping(site_id) = 0, grouping(month) = 0, false, site_id, month, NULL, NULL, count(*), count(*) FILTER (WHERE heartDisease = 1)
    FROM months GROUP BY CUBE (site_id, month)
)
SELECT *, yes / lines::DOUBLE AS rate FROM both_kinds WHERE lines > 0
"""


_HISTOGRAMS = ", ".join(f"quantile_disc({f}, 0.5) AS {f}" if f in NUMBER_FIELDS else f"histogram({f}) AS {f}" for f in FEATURES)


def _typical(table: str, f: str) -> str:
    """A measured answer's median, else the smallest of the codes that the histogram has most often."""
    if f in NUMBER_FIELDS:
        return f"{table}.{f}"
    most = f"list_max(map_values({table}.{f}))"
    return f"list_min(list_transform(list_filter(map_entries({table}.{f}), lambda e: e.value = {most}), lambda e: e.key))"


def _filled_by(known: str) -> str:
    tests = ", ".join(f"CASE WHEN {known.format(f=f)} THEN '{f}' END" for f in FEATURES)
    return f"list_filter([{tests}], lambda f: f IS NOT NULL)"


FILL_MISSING_ANSWERS_SQL = f"""
WITH {ENCODED_ANSWERS_CTE},
latest AS (SELECT * FROM encoded_answers QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY version DESC) = 1),
known AS (
    SELECT response_id, {", ".join(f"arg_max({f}, version) FILTER ({f} IS NOT NULL) AS {f}" for f in FEATURES)}
    FROM encoded_answers GROUP BY response_id
),
complete AS (SELECT * FROM latest WHERE NOT is_error AND {" AND ".join(f"{f} IS NOT NULL" for f in FEATURES)}),
own AS (SELECT age AS own_age, sex AS own_sex, {_HISTOGRAMS} FROM complete GROUP BY complete.age, complete.sex),
everyone AS (SELECT {_HISTOGRAMS} FROM complete)
SELECT latest.response_id, latest.version, latest.heartDisease,
       {", ".join(f"coalesce(known.{f}, {_typical('own', f)}, {_typical('everyone', f)}) AS {f}" for f in FEATURES)},
       {_filled_by("latest.{f} IS NULL AND known.{f} IS NOT NULL")} AS carried,
       {_filled_by("known.{f} IS NULL")} AS typical
FROM latest JOIN known USING (response_id) CROSS JOIN everyone
LEFT JOIN own ON known.age = own_age AND known.sex = own_sex
WHERE NOT latest.is_error
"""

ADJUSTED_RISK_FACTORS_SQL = f"""
WITH {POINTS_CTE},
exposures AS (
    UNPIVOT (SELECT id, heartDisease AS label, age AS age_code, sex AS sex_code, race AS race_code,
                    smoking, alcohol, stroke, diffWalking, diabetic, activity, asthma, kidneyDisease, skinCancer FROM wide)
    ON smoking, alcohol, stroke, diffWalking, diabetic, activity, asthma, kidneyDisease, skinCancer
    INTO NAME factor VALUE exposure
),
cells AS (
    SELECT factor, count(*)::DOUBLE AS n,
           count(*) FILTER (exposure = 1 AND label = 1) AS a, count(*) FILTER (exposure = 1 AND label = 0) AS b,
           count(*) FILTER (exposure <> 1 AND label = 1) AS c, count(*) FILTER (exposure <> 1 AND label = 0) AS d
    FROM exposures GROUP BY factor, age_code, sex_code, race_code
),
sums AS (
    SELECT factor, sum(a + b)::BIGINT AS exposed, sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude,
           nullif(sum(a * d / n), 0) AS r, nullif(sum(b * c / n), 0) AS s,
           sum((a + d) / n * a * d / n) AS pr, sum((a + d) / n * b * c / n + (b + c) / n * a * d / n) AS mixed,
           sum((b + c) / n * b * c / n) AS qs
    FROM cells GROUP BY factor
)
SELECT factor, exposed, crude, coalesce(r, 0) / s AS adjusted,
       r / s * exp(-1.96 * sqrt(pr / (2 * r * r) + mixed / (2 * r * s) + qs / (2 * s * s))) AS low,
       r / s * exp(1.96 * sqrt(pr / (2 * r * r) + mixed / (2 * r * s) + qs / (2 * s * s))) AS high
FROM sums
"""


def sql_statements() -> dict[str, str]:
    """Query name to its SQL statement, for every query that has one."""
    return {
        name.removesuffix("_SQL").lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str)
    }
