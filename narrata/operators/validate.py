"""Validation of chat JSON-lines datasets: structure, identifier leaks and token budget.

Each non-blank line is parsed once into a VARIANT; every check is then an expression over that
value, so a dataset is validated in one narrow stage and summarised with one partial and final
aggregate. Only the digest and the preview are top-k queries (``TakeOrderedAndProject``).

Strictness follows common JSON readers: strings in double quotes, no trailing text, no raw
control characters inside strings, NaN/Infinity and repeated keys (last wins) accepted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from narrata.functions.text import ascii_digits, strip_ws

EXPECTED_ROLES = ("system", "user", "assistant")
CHECKED_MESSAGES = 3

# Leak patterns: region codes such as 35.73 or 35.73.03.1011, 16-digit card numbers, and long
# digit runs (raw account numbers), each with a word boundary at both ends. Digits and word
# boundaries are Unicode-aware. The leading boundary is checked after the first digit
# ("a digit not preceded by a word character"), so the scan starts on a cheap digit test.
REGION_CODE_PATTERN = r"(?U)\d(?<!\w\d)\d\.\d{2}(?:\.\d{2,5})?\b"
ID16_PATTERN = r"(?U)\d(?<!\w\d)\d{15}\b"
LONG_DIGITS_PATTERN = r"(?U)\d(?<!\w\d)(?<!PLN-\d)\d{7,}\b"
# What every leak holds: five digits in a row, or four around a dot. All digits lie in these ranges, which
# are quicker to test than the digit property, so that texts without a leak are read once.
_MAYBE_DIGIT = r"0-9\u0660-\x{10FFFF}"
_SUSPECT_PATTERN = rf"[{_MAYBE_DIGIT}]{{2}}[.{_MAYBE_DIGIT}][{_MAYBE_DIGIT}]{{2}}"
LEAK_CODES = ("region_code", "id16", "long_digits")
# The label marker at the end of the assistant message.
LABEL_PATTERN = r"[Dd](?iU)esil Nasional:\s*(\d+)"

TOKEN_CHARS = 4
TOKEN_LIMIT = 500

# A string no JSON line can end with by accident; see ``valid_json``.
_END_MARK = "\u0001narrata-end-of-value\u0002"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
           "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false",
           "allowBackslashEscapingAnyCharacter": "false", "allowComments": "false",
           "allowUnquotedFieldNames": "false", "maxNumLen": str(2**31 - 1), "mode": "PERMISSIVE"}


def _wrapped(value: Column) -> Column:
    mark = _END_MARK.replace("\u0001", "\\u0001").replace("\u0002", "\\u0002")
    return F.concat(F.lit("["), value, F.lit(',"' + mark + '"]'))


def valid_json(value: Column) -> Column:
    """True when the text is exactly one JSON value.

    Spark's JSON readers stop after the first value and ignore what follows, so the line is
    wrapped as ``[<line>,"<mark>"]``: trailing text breaks the array or adds elements, and the
    line is valid only if the array has exactly two elements, the second being the mark.
    """
    arr = F.from_json(_wrapped(value), "array<string>", _STRICT)
    # The reader takes more spellings of infinity than JSON readers commonly do.
    bare = F.regexp_replace(value, r'"(?:[^"\\]++|\\.)*+"', '""')
    spelt = F.regexp_like(value, F.lit(r"\+Inf|INF")) & F.regexp_like(bare, F.lit(r"\+Inf|INF"))
    return F.coalesce((F.size(arr) == 2) & (F.get(arr, 1) == F.lit(_END_MARK)) & ~spelt, F.lit(False))


def parsed_wrapped(value: Column) -> Column:
    """The wrapped line as a VARIANT (NULL when the VARIANT parser refuses it)."""
    return F.try_parse_json(_wrapped(value))


def wrapped_ok(wv: Column) -> Column:
    """The VARIANT of the wrapped line holds exactly the value and the mark."""
    return (wv.isNotNull() & F.try_variant_get(wv, "$[2]", "variant").isNull()
            & F.coalesce(F.try_variant_get(wv, "$[1]", "string") == F.lit(_END_MARK), F.lit(False)))


def kind(v: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, ..., or NULL."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (NULL and non-objects give false)."""
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as a variant: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def string_field(v: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(field(v, name)) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


# A number that the VARIANT parser refuses: not finite, or of very many digits.
_REFUSED = r"-?Infinity|NaN|-?[0-9][0-9.eE+-]{300,}+"
# A JSON string, or such a number outside strings.
_STRING_OR_REFUSED = rf'("(?:[^"\\]|\\.)*+")|({_REFUSED})'


def refused_as_null(value: Column) -> Column:
    """The JSON text with numbers outside strings that the VARIANT parser refuses written as null.

    Every check treats a number exactly like null (neither is a list, an object or a string), so the
    rewritten text can stand in for the original. A NUL character, which a valid JSON text cannot hold
    raw, marks the tokens between the two replacements.
    """
    marked = F.regexp_replace(value, _STRING_OR_REFUSED, "$1\u0000$2")
    return F.regexp_replace(F.regexp_replace(marked, f"\u0000({_REFUSED})", "null"), "\u0000", "")


def parse(lines: DataFrame, carry=()) -> DataFrame:
    """(file_name, line_no, value, valid, record, messages) for scanned non-blank lines.

    Columns named in ``carry`` are passed through unchanged.
    """
    keep = ["file_name", "line_no", "value", *carry]
    # One VARIANT parse of the wrapped line gives both validity and the record. The stricter
    # text check runs only when that parse fails (NaN, Infinity and very long numbers are valid but not VARIANT).
    wrapped = lines.select(*keep, parsed_wrapped(F.col("value")).alias("wv"))
    ok = wrapped_ok(F.col("wv"))
    parsed = wrapped.select(*keep, ok.alias("ok"), "wv").select(
        *keep,
        F.when(F.col("ok"), F.lit(True)).otherwise(valid_json(F.col("value"))).alias("valid"),
        F.when(F.col("ok"), F.try_variant_get(F.col("wv"), "$[0]", "variant")).alias("record"))
    # Valid lines the VARIANT parser refused hold such numbers; parse them without those.
    parsed = parsed.select(*keep, "valid", F.coalesce(
        F.col("record"), F.when(F.col("valid"), F.try_parse_json(refused_as_null(F.col("value"))))
    ).alias("record"))
    # A valid, stripped JSON text is an object exactly when it starts with '{'; this avoids
    # computing the schema of the whole record just to learn its top-level type.
    record_is_object = F.col("valid") & F.col("record").isNotNull() & (F.left(F.col("value"), F.lit(1)) == "{")
    parsed = parsed.select("*", record_is_object.alias("record_is_object"))
    msgs = F.when(F.col("record_is_object"),
                  F.try_variant_get(F.col("record"), "$.messages", "array<variant>"))
    return parsed.select("*", msgs.alias("messages"))


def messages_code() -> Column:
    """record_not_object, messages_not_list, message_count or NULL (for valid lines)."""
    msgs = F.col("messages")
    return (F.when(~F.col("record_is_object"), F.lit("record_not_object"))
            .when(msgs.isNull(), F.lit("messages_not_list"))
            .when(F.size(msgs) != CHECKED_MESSAGES, F.lit("message_count")))


def _message(i: int) -> Column:
    return F.get(F.col("messages"), i)


def role_code(i: int) -> Column:
    """For message i (present): message_not_object, role or NULL."""
    m = _message(i)
    role = F.try_variant_get(field(m, "role"), "$", "string")
    return (F.when(~is_object(m), F.lit("message_not_object"))
            .when(F.coalesce(role, F.lit("")) != EXPECTED_ROLES[i], F.lit("role")))


def content_code(i: int) -> Column:
    """For object message i: content_not_string, empty_content or NULL."""
    m = _message(i)
    cv = field(m, "content")
    text = F.try_variant_get(cv, "$", "string")
    return (F.when(cv.isNull(), F.lit("empty_content"))
            .when(F.coalesce(kind(cv) != "STRING", F.lit(True)), F.lit("content_not_string"))
            .when(strip_ws(text) == "", F.lit("empty_content")))


def without_lines(text: Column, starts: Sequence[str]) -> Column:
    """The text without its lines that begin with one of these phrases. Lines end at a line feed."""
    for start in starts:
        text = F.regexp_replace(text, rf"(?md)^{re.escape(start)}[^\n]*\n?", "")
    return text


def message_text(exempt_lines: Sequence[str] = ()) -> Column:
    """Contents of all object messages, in order, joined by spaces (non-strings count as empty).

    Lines that begin with a phrase of ``exempt_lines`` are left out.
    """
    objs = F.filter(F.col("messages"), lambda m: is_object(m))
    return F.array_join(F.transform(objs, lambda m: without_lines(F.coalesce(string_field(m, "content"), F.lit("")), exempt_lines)),
                        " ")


def leak_columns(text: Column) -> list[Column]:
    """region_match, id16 and long_digits_match over a message text column."""
    suspect = F.regexp_like(text, F.lit(_SUSPECT_PATTERN))
    long_run = F.when(suspect, F.regexp_like(text, F.lit(r"(?U)\d{8}"))).otherwise(suspect)
    return [F.when(suspect, F.regexp_substr(text, F.lit(REGION_CODE_PATTERN))).alias("region_match"),
            F.when(long_run, F.regexp_like(text, F.lit(ID16_PATTERN))).otherwise(long_run).alias("id16"),
            F.when(long_run, F.regexp_substr(text, F.lit(LONG_DIGITS_PATTERN))).alias("long_digits_match")]


def token_estimate() -> Column:
    """max(1, chars // 4) over the first user and first assistant contents; NULL on bad input.

    Scanning for a role stops at the first match, so only messages before the chosen ones must
    be objects with a role; a chosen content must be a string.
    """
    msgs = F.col("messages")

    def ok(m):
        return is_object(m) & field(m, "role").isNotNull()

    def has_role(m, r):
        return ok(m) & F.coalesce(F.try_variant_get(field(m, "role"), "$", "string") == r, F.lit(False))

    first_bad = F.array_position(F.transform(msgs, lambda m: ~ok(m)), True)
    k_user = F.array_position(F.transform(msgs, lambda m: has_role(m, "user")), True)
    k_asst = F.array_position(F.transform(msgs, lambda m: has_role(m, "assistant")), True)

    def chosen(k):
        m = F.get(msgs, (k - 1).cast("int"))
        return F.when(k == 0, F.lit("")).otherwise(string_field(m, "content"))

    raises = (first_bad > 0) & ((k_user == 0) | (first_bad < k_user) | (k_asst == 0) | (first_bad < k_asst))
    text = F.concat(chosen(k_user), chosen(k_asst))
    n = F.greatest(F.lit(1), F.floor(F.char_length(text) / TOKEN_CHARS)).cast("int")
    return F.when(msgs.isNotNull() & ~raises & text.isNotNull(), n)


def extract_label() -> Column:
    """The decile from the first assistant message whose content carries the label marker.

    NULL when the record is not an object with a messages list, when no assistant content
    matches, or when a non-object message or a non-string assistant content comes first.
    """
    msgs = F.col("messages")

    def found(m):
        """The marker's digits, '' where there is no marker, or NULL for a message that ends the search."""
        assistant = F.try_variant_get(m, "$.role", "string") == "assistant"
        return F.when(is_object(m), F.when(assistant, F.regexp_extract(string_field(m, "content"), LABEL_PATTERN, 1)).otherwise(""))

    first = F.get(F.filter(F.transform(msgs, found), lambda digits: digits.isNull() | (digits != "")), 0)
    return ascii_digits(first).try_cast("int")


def _computed_once(analysed: DataFrame) -> DataFrame:
    """Count the analysed lines, which keeps later filters on derived columns (valid, label) above this point.

    The optimizer would otherwise copy the whole parse into a pushed-down filter, repeating it,
    possibly below a repartition where fewer tasks run it.
    """
    return analysed.observe(f"analysed-lines-{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("lines"))


def labelled(lines: DataFrame, carry=()) -> DataFrame:
    """(file_name, line_no, value, label) of scanned lines, without the other checks."""
    return _computed_once(parse(lines, carry).select("file_name", "line_no", "value", *carry, extract_label().alias("label")))


def analyse(lines: DataFrame, carry=(), exempt_lines: Sequence[str] = ()) -> DataFrame:
    """Every per-line check of scanned lines; callers select what they need.

    Columns named in ``carry`` are passed through unchanged. The leak checks ignore message lines
    that begin with a phrase of ``exempt_lines``.
    """
    p = parse(lines, carry)
    per_msg = []
    for i in range(CHECKED_MESSAGES):
        present = F.col("messages").isNotNull() & (F.size(F.col("messages")) > i)
        per_msg += [F.when(present, role_code(i)).alias(f"role_code_{i}"),
                    F.when(present & is_object(_message(i)), content_code(i)).alias(f"content_code_{i}"),
                    present.alias(f"present_{i}")]
    text = F.when(F.col("messages").isNotNull(), message_text(exempt_lines))
    checked = p.select(
        "file_name", "line_no", "value", *carry, "valid", "messages",
        F.when(F.col("valid"), messages_code()).alias("messages_code"),
        F.when(F.col("messages").isNotNull(), F.size("messages")).alias("n_messages"),
        *per_msg, text.alias("text"),
        token_estimate().alias("tokens"), extract_label().alias("label"))
    return _computed_once(checked)


def leaks(lines: DataFrame, ignored: str) -> DataFrame:
    """(file_name, line_no, region_match, id16, long_digits_match) of the scanned lines with a leak.

    What matches the pattern ``ignored`` is removed from the message text first. Most texts hold nothing
    that looks like a leak, so the patterns run only on those that do.
    """
    texts = parse(lines).select("file_name", "line_no", F.when(F.col("messages").isNotNull(), message_text()).alias("text"))
    kept = texts.select("file_name", "line_no", F.regexp_replace("text", ignored, "").alias("text"))
    found = _computed_once(kept).where(F.regexp_like("text", F.lit(_SUSPECT_PATTERN))).select(
        "file_name", "line_no", *leak_columns(F.col("text")))
    return found.where(F.col("region_match").isNotNull() | F.col("id16") | F.col("long_digits_match").isNotNull())


def _finding(code: Column, index: Column | None = None, detail: Column | None = None) -> Column:
    return F.struct(code.alias("code"), (index if index is not None else F.lit(None).cast("int")).alias("message_index"),
                    (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))


def findings() -> Column:
    """Ordered findings of an analysed line: ARRAY<STRUCT<code, message_index, detail>>."""
    code = F.col("messages_code")
    stop = code.isin("record_not_object", "messages_not_list")
    parts = [F.when(code.isNotNull(), _finding(code))]
    for i in range(CHECKED_MESSAGES):
        for col in (f"role_code_{i}", f"content_code_{i}"):
            parts.append(F.when(F.col(col).isNotNull(), _finding(F.col(col), F.lit(i))))
    parts += [
        F.when(F.col("region_match").isNotNull(), _finding(F.lit("region_code"), detail=F.col("region_match"))),
        F.when(F.col("id16"), _finding(F.lit("id16"))),
        F.when(F.col("long_digits_match").isNotNull(),
               _finding(F.lit("long_digits"), detail=F.col("long_digits_match"))),
    ]
    return (F.when(~F.col("valid"), F.array(_finding(F.lit("invalid_json"))))
            .when(stop, F.array(_finding(code)))
            .otherwise(F.array_compact(F.array(*parts))))


def validate_records(analysed: DataFrame) -> DataFrame:
    """(file_name, line_no, findings, n_errors, tokens) per non-blank line."""
    with_leaks = analysed.select("*", *leak_columns(F.col("text")))
    return with_leaks.select("file_name", "line_no", findings().alias("findings"), "tokens").select(
        "file_name", "line_no", "findings", F.size("findings").alias("n_errors"), "tokens")


def summary(records: DataFrame, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row: records, errors, passed and token statistics (one partial/final aggregate)."""
    agg = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("n_errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.avg("tokens").alias("tokens_mean"),
        F.min("tokens").alias("tokens_min"),
        F.max("tokens").alias("tokens_max"),
        F.count_if(F.col("tokens") > token_limit).alias("over_limit"),
        F.count("tokens").alias("estimated"))
    return agg.select(
        "records", "errors", (F.col("errors") == 0).alias("passed"), "tokens_mean",
        F.col("tokens_min").cast("int").alias("tokens_min"), F.col("tokens_max").cast("int").alias("tokens_max"),
        F.col("over_limit").cast("bigint").alias("over_limit"),
        F.when(F.col("records") > 0, F.col("over_limit") * 100.0 / F.col("records")).alias("over_limit_pct"),
        F.col("estimated").cast("bigint").alias("estimated"))


def summary_by_file(records: DataFrame, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """One verdict for each file: findings of structure and of leaks, and token statistics.

    One mergeable aggregate, so that a file of any size costs each task one row.
    """
    leaks = F.size(F.filter("findings", lambda f: f["code"].isin(*LEAK_CODES)))
    return (records.select("file_name", "tokens", leaks.alias("leaks"), "n_errors").groupBy("file_name").agg(
        F.count("*").alias("records"), F.sum(F.col("n_errors") - F.col("leaks")).alias("structure_errors"),
        F.sum("leaks").alias("leak_errors"), (F.sum("n_errors") == 0).alias("passed"), F.avg("tokens").alias("tokens_mean"),
        F.max("tokens").alias("tokens_max"), F.count_if(F.col("tokens") > token_limit).alias("over_limit")))


def error_digest(records: DataFrame, per_line: int = 3, limit: int = 20) -> DataFrame:
    """The first ``limit`` findings in file order, at most ``per_line`` from each line."""
    exploded = records.where(F.col("n_errors") > 0).select(
        "file_name", "line_no", F.posexplode(F.slice("findings", 1, per_line)).alias("pos", "f"))
    top = exploded.orderBy("file_name", "line_no", "pos").limit(limit)
    # Numbering runs over the ``limit`` rows kept by the top-k, never over the dataset.
    w = Window.orderBy("file_name", "line_no", "pos")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "file_name", "line_no",
                      F.col("f.code").alias("code"), F.col("f.message_index").alias("message_index"),
                      F.col("f.detail").alias("detail"))


def preview(scanned: DataFrame, n: int = 5, pool: int = 1000, seed: int = 42, cut: int = 400) -> DataFrame:
    """A seeded preview of ``n`` of the first ``pool`` scanned lines, one row per message.

    The pool and the draw are both top-k queries, so no task ever holds more than ``pool`` rows, and
    only the drawn lines are parsed.
    """
    first = scanned.orderBy("file_name", "line_no").limit(pool)
    draw_key = F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_no"))
    drawn = first.select("*", draw_key.alias("k")).orderBy("k", "file_name", "line_no").limit(n)
    numbered = parse(drawn.select("*", F.row_number().over(Window.orderBy("k", "file_name", "line_no"))
                                  .cast("int").alias("sample_no")), carry=("sample_no",))
    msgs = numbered.select("sample_no", "file_name", "line_no", "messages",
                           F.posexplode_outer("messages").alias("i", "m"))
    content = string_field(F.col("m"), "content")
    role = string_field(F.col("m"), "role")
    return msgs.select(
        "sample_no", "file_name", "line_no", F.col("i").cast("int").alias("message_index"),
        F.upper(role).alias("role"), F.left(content, F.lit(cut)).alias("content"),
        F.when(F.col("m").isNotNull(), F.coalesce(F.char_length(content) > cut, F.lit(False))).alias("cut"))
