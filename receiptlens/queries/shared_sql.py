"""SQL expressions and common table expressions (CTEs) shared across queries."""


def digits_expr(text: str) -> str:
    """Build an expression that strips all characters except 0-9 from ``text``."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def price_like(text: str) -> str:
    """Build a predicate that matches a digit followed only by digits and separators."""
    return f"regexp_full_match({text}, '[0-9][0-9.,]*')"


def whole_units_expr(raw_amount: str) -> str:
    """Build an expression that extracts the integer part of an amount as a digit string."""
    amount = f"regexp_replace({raw_amount}, '[^0-9.,]', '', 'g')"
    without_cents = f"regexp_replace({amount}, '[.,][0-9][0-9]$', '')"
    return f"nullif({digits_expr(without_cents)}, '')"


def round_half_up(value: str, decimals: int) -> str:
    """Build an expression that rounds a double half up, using its decimal representation."""
    return f"round(({value})::DOUBLE::VARCHAR::DECIMAL(38, 24), {decimals})::DOUBLE"


def percentage(numerator: str, denominator: str) -> str:
    """Build a percentage expression rounded to 1 decimal place, null if the denominator is 0."""
    return round_half_up(f"100 * {numerator} / nullif({denominator}, 0)", 1)


def last_json_value(document: str, key: str) -> str:
    """Build an expression for the value of the last occurrence of ``key`` in a JSON object."""
    position_from_end = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"list_reverse(json_extract({document}, '$.*'))[{position_from_end}]"


def build_totals_cte(records_table: str) -> str:
    """Build a CTE that adds the parsed annotation fields, ``true_total_raw`` and ``true_total``."""
    return f"""
totals AS (
  SELECT *,
    CASE WHEN json_valid(ground_truth) THEN ground_truth::JSON END AS annotation,
    {last_json_value("annotation", "gt_parse")} AS gt_parse,
    {last_json_value("gt_parse", "total")} AS total,
    {last_json_value("total", "total_price")} AS price,
    CASE WHEN json_type(price) = 'ARRAY' THEN price ->> '$[0]' ELSE price ->> '$' END
      AS true_total_raw,
    {whole_units_expr("true_total_raw")} AS true_total
  FROM {records_table}
)"""


def build_words_cte(records_table: str) -> str:
    """Build CTEs for exploded ``detections`` and non-blank ``words``, keeping other columns."""
    return f"""
detections AS (
  SELECT * EXCLUDE (d), d.text AS text, d.conf AS conf, d.box AS box
  FROM (
    SELECT * EXCLUDE (ocr), (generate_subscripts(ocr, 1) - 1)::INT AS pos, unnest(ocr) AS d
    FROM {records_table}
  )
),
words AS (
  SELECT * REPLACE (trim(text, ' ') AS text), {digits_expr("text")} AS digits
  FROM detections WHERE trim(text, ' ') <> ''
)"""


TOTALS_CTE = build_totals_cte("ocr_records")
WORDS_CTE = f"{TOTALS_CTE}, {build_words_cte('totals')}"
WEAK_LABEL_EXPR = "CASE WHEN digits = true_total THEN 'TOTAL' ELSE 'OTHER' END"

# One row per stored record with its word counts and whether OCR captured its total.
RECEIPTS_CTE = f"""{WORDS_CTE},
receipts AS (
  SELECT t.split, t.idx, t.store_id, t.scanned_at, t.true_total_raw, t.true_total,
    count(w.pos) AS n_words,
    count(*) FILTER (w.conf < 0.5) AS n_low,
    count(w.conf) AS n_rated,
    sum(w.conf) AS conf_sum,
    list_sort(list(DISTINCT w.digits) FILTER (w.digits <> '')) AS ocr_numbers,
    count(*) FILTER (w.digits = t.true_total) > 0 AS is_exact,
    count(*) FILTER (contains(w.digits, t.true_total)) > 0 AS is_embedded
  FROM totals t LEFT JOIN words w USING (split, idx)
  GROUP BY ALL
)"""

# Deduplicate, validate and parse the writes, then select the latest valid record per receipt.
WRITES_CTE = """
documents AS (
  SELECT DISTINCT write_id, split, idx, written_at,
    CASE WHEN json_valid(body) THEN body END AS doc
  FROM ocr_files
),
writes AS (
  SELECT * EXCLUDE (doc),
    coalesce(
      json_type(doc, '$.ocr') = 'ARRAY'
      AND coalesce(json_type(doc, '$.idx'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(doc, '$.ground_truth'), 'NULL') IN ('NULL', 'VARCHAR')
      AND json_type(doc, '$.ocr[*]') <@ ['NULL', 'OBJECT']
      AND json_type(doc, '$.ocr[*].text') <@ ['NULL', 'VARCHAR']
      AND (json_type(doc, '$.ocr[*].box') || json_type(doc, '$.ocr[*].box[*]'))
        <@ ['NULL', 'ARRAY']
      AND (json_type(doc, '$.ocr[*].conf') || json_type(doc, '$.ocr[*].box[*][*]'))
        <@ ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
      false
    ) AS valid,
    CASE WHEN valid THEN doc ->> '$.ground_truth' END AS ground_truth,
    CASE WHEN valid THEN from_json(
      doc -> '$.ocr', '[{"box": [["DOUBLE"]], "text": "VARCHAR", "conf": "DOUBLE"}]'
    ) END AS ocr
  FROM documents
),
current_records AS (
  SELECT * FROM writes WHERE valid
  QUALIFY row_number() OVER (PARTITION BY split, idx ORDER BY written_at DESC, write_id DESC) = 1
)"""

LABELED_CTE = "labeled AS (SELECT DISTINCT * FROM labeled_words)"


def placed(words_table: str) -> str:
    """Build a CTE that adds the page size, bounding boxes and adjacent words to each word."""
    return f"""
placed AS (
  SELECT *,
    CASE WHEN list_transform(box, lambda c: len(c)) = [2, 2, 2, 2] AND list_count(flatten(box)) = 8
    THEN [
      list_min(list_transform(box, lambda c: c[1])), list_min(list_transform(box, lambda c: c[2])),
      list_max(list_transform(box, lambda c: c[1])), list_max(list_transform(box, lambda c: c[2]))
    ] END AS rect,
    CASE WHEN rect IS NOT NULL AND width > 0 AND height > 0 THEN [
      trunc(1000 * rect[1] / width), trunc(1000 * rect[2] / height),
      trunc(1000 * rect[3] / width), trunc(1000 * rect[4] / height)
    ]::BIGINT[] END AS unclamped,
    list_transform(unclamped, lambda v: greatest(0, least(1000, v))::INT) AS grid,
    lag(text) OVER (PARTITION BY split, idx ORDER BY pos) AS prev_text,
    lead(text) OVER (PARTITION BY split, idx ORDER BY pos) AS next_text
  FROM {words_table} LEFT JOIN (SELECT DISTINCT * FROM page_sizes) USING (split, idx)
)"""


def scored(words_table: str) -> str:
    """Build the CTEs that compute each word's ``score`` from ``tagger_weights``."""

    def weight_expr(feature: str) -> str:
        return f"coalesce((SELECT weight FROM tagger_weights WHERE feature = {feature}), 0)"

    return f"""{placed(words_table)},
scored AS (
  SELECT *,
    {weight_expr("'bias'")}
    + {weight_expr("'x1'")} * coalesce(grid[3], 0)
    + {weight_expr("'y0'")} * coalesce(grid[2], 0)
    + {weight_expr("'price_like'")} * {price_like("text")}::INT
    + {weight_expr(f"'digits=' || length({digits_expr('text')})")}
    + {weight_expr("'word=' || text")}
    + {weight_expr("'prev=' || prev_text")} AS score
  FROM placed
)"""


def measured(words_table: str) -> str:
    """Build a CTE of the evaluation set: TOTAL and OTHER words on receipts with a TOTAL label."""
    return f"""
measured AS (
  SELECT * FROM {words_table} WHERE label IN ('TOTAL', 'OTHER')
  QUALIFY bool_or(label = 'TOTAL') OVER (PARTITION BY split, idx)
)"""


def confusion_count_aggs(is_predicted_total: str) -> str:
    """Build the ``tp``, ``fp`` and ``fn`` aggregate expressions."""
    return f"""
  count(*) FILTER (label = 'TOTAL' AND {is_predicted_total}) AS tp,
  count(*) FILTER (label = 'OTHER' AND {is_predicted_total}) AS fp,
  count(*) FILTER (label = 'TOTAL' AND NOT {is_predicted_total}) AS fn"""


METRIC_EXPRS = f"""
  {round_half_up("coalesce(tp / nullif(tp + fp, 0), 0)", 3)} AS "precision",
  {round_half_up("coalesce(tp / nullif(tp + fn, 0), 0)", 3)} AS recall,
  {round_half_up("coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)", 3)} AS f1"""

# One row per stored record with the words that the linear tagger predicts as its total.
PREDICTIONS_CTE = f"""{WORDS_CTE}, {scored("words")},
predictions AS (
  SELECT t.split, t.idx, t.true_total,
    coalesce(list(s.text ORDER BY s.pos) FILTER (s.score > 0), []) AS total_tokens,
    coalesce(list(s.pos ORDER BY s.pos) FILTER (s.score > 0), []) AS total_positions,
    CASE WHEN count(s.pos) = 0 THEN 'no_text' WHEN max(s.score) > 0 THEN 'found'
      ELSE 'none_found' END AS status,
    first(s.text ORDER BY s.score DESC, s.pos) FILTER (s.score > 0) AS best_text,
    max(s.score) FILTER (s.score > 0) AS best_score,
    bool_or(s.digits = t.true_total) AS is_captured,
    bool_or(s.digits = t.true_total AND s.score > 0) AS is_found
  FROM totals t LEFT JOIN scored s USING (split, idx)
  GROUP BY t.split, t.idx, t.true_total
)"""
