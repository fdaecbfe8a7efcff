"""The landing zone: listing, the processed-file ledger, and framing-aware JSON scans.

Topic messages land as files under
``topics/<topic>/year=YYYY/month=MM/day=DD/hour=HH/<topic>+<partition>+<offset>.json``.
A file holds repository messages as JSON lines, as one JSON array on one line,
or as a pretty-printed array over many lines, and a file with any invalid
JSON is rejected whole.

Two shapes are parsed. *File rows* (one row per landing file with its
``landed_at`` and its lines as a sorted ``array<struct<line_no, line>>``) are
what a live landing zone read with ``wholetext`` yields (``read_landing_zone``,
``read_landing_stream``); ``parse_files`` detects framing, validates and
extracts messages per row with higher-order functions, in batch and in
streaming alike. A *table of lines* is parsed by ``scan_lines`` without
gathering line-framed files at all: a small table of per-file facts comes
first, and each line is then parsed where it sits; only array-framed files,
whose one JSON document spans lines, are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelens.constants import LANDING_SUFFIX, LANDING_TOPIC_PREFIX
from issuelens.functions.text import WS_CLASS, is_blank, strip_ws
from issuelens.schemas import LANDING_LINES, MESSAGE
from issuelens.workspace import stored

LINE = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])

FILE_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("lines", T.ArrayType(LINE)),
    ]
)


# ---------------------------------------------------------------- listing


def year_prefix(year: int, topic_prefix: str = LANDING_TOPIC_PREFIX) -> str:
    return f"{topic_prefix}year={year}/"


def is_listed(path: Column, year: int | None = None, topic_prefix: str = LANDING_TOPIC_PREFIX) -> Column:
    """True for JSON files under the topic (and under ``year`` unless it is None).

    Case-sensitive; '.json.tmp' or '.txt' files are not listed.
    """
    prefix = year_prefix(year, topic_prefix) if year is not None else topic_prefix
    return F.startswith(path, F.lit(prefix)) & F.endswith(path, F.lit(LANDING_SUFFIX))


def list_landing_files(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Distinct JSON file paths under the year's prefix."""
    return lines.where(is_listed(F.col("path"), year)).select("path").distinct()


def distinct_files(lines: DataFrame, year: int | None = None) -> DataFrame:
    """One row: the number of distinct listed JSON files (repeated lines count once)."""
    return lines.where(is_listed(F.col("path"), year)).agg(F.count_distinct("path").alias("n_files"))


# ---------------------------------------------------------------- ledger


def ledger_paths(ledger: DataFrame) -> DataFrame:
    """Distinct ledger paths, trimmed of white space, empty entries dropped, case kept."""
    trimmed = ledger.select(strip_ws(F.col("path")).alias("path"))
    return trimmed.where(F.col("path").isNotNull() & (F.col("path") != "")).distinct()


def new_files(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files not yet in the ledger (exact comparison after trimming).

    A left anti join: Spark broadcasts the ledger when its measured size is
    under the broadcast threshold and shuffles both sides otherwise, so the
    plan stays valid however long the ledger grows.
    """
    return listed.join(ledger_paths(ledger), "path", "left_anti")


# ---------------------------------------------------------------- file rows


def file_rows(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Gather a table of lines into one row per file, lines sorted by number.

    Exact copies of a line (same path and line number) collapse to one. The
    lines are hash-partitioned by path into ``partitions`` (default: the
    session's shuffle partitions) and the aggregation reuses that
    partitioning, so parsing, which costs CPU rather than bytes, keeps that
    many tasks instead of being coalesced by size into a few.
    """
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n, "path").groupBy("path").agg(
        F.max("landed_at").alias("landed_at"),
        F.array_sort(F.collect_set(F.struct("line_no", "line"))).alias("lines"),
    )


def split_text(text: Column) -> Column:
    """Lines of a file's text as ``array<struct<line_no, line>>``; a final newline adds no line."""
    body = F.regexp_replace(text, r"\r?\n$", "")
    parts = F.split(body, r"\r?\n", -1)
    return F.transform(parts, lambda x, i: F.struct((i + 1).cast("int").alias("line_no"), x.alias("line")))


def _zone_dir(root: str, topic: str | None) -> str:
    return f"{root.rstrip('/')}/topics/{topic}" if topic else root


def read_landing_zone(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """File rows of a landing zone on disk or object storage (``path`` relative to ``root``).

    Each file is read whole (``wholetext``) and split into numbered lines;
    ``landed_at`` is the file's modification time. With ``topic``, only
    ``root/topics/<topic>`` is read; when a streaming file sink wrote that
    folder, Spark reads just the files its log committed.
    """
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(_zone_dir(root, topic))
        .select("value", "_metadata.file_path", "_metadata.file_modification_time")
    )
    return _landing_file_rows(raw, root)


def read_landing_stream(
    spark: SparkSession, root: str, topic: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming file rows of a landing zone: each new file arrives whole in one micro-batch."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(_zone_dir(root, topic)).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    return _landing_file_rows(raw, root)


def _landing_file_rows(raw: DataFrame, root: str) -> DataFrame:
    base = root.split("://")[-1].rstrip("/") + "/"
    rel = F.substring_index(F.col("file_path"), base, -1)
    return raw.select(
        rel.alias("path"),
        F.col("file_modification_time").alias("landed_at"),
        split_text(F.col("value")).alias("lines"),
    )


def lines_of(files: DataFrame) -> DataFrame:
    """The inverse of ``file_rows``: one row per line."""
    return files.select("path", F.inline("lines"), "landed_at").select(*[f.name for f in LANDING_LINES.fields])


# ---------------------------------------------------------------- parsing


_END = '{"end":true}'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, of any size, and nothing after it.

    The text is parsed as the first of two array elements: whatever else
    follows the value displaces or breaks the second, a known end mark.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f",{_END}]")), T.ArrayType(T.StringType()), _STRICT)
    # All that follows the first element, named once so that the text is parsed once.
    return F.coalesce(F.slice(elements, 2, 2) == F.array(F.lit(_END)), F.lit(False))


def parse_files(files: DataFrame) -> DataFrame:
    """Detect each file's framing, validate it and extract its messages, per row.

    Keeps ``path``, ``landed_at`` and ``lines``; adds ``n_lines``, ``is_array``, ``valid`` and ``messages`` (an
    ``array<struct<message_no, line_no, m>>`` in file order; ``line_no`` is
    null under array framing). A file whose trimmed text starts with '[' and
    ends with ']' is one JSON array; otherwise each non-blank line is one
    message. Any text that fails to parse makes the file invalid.
    """
    non_blank = F.filter("lines", lambda x: ~is_blank(x["line"]))
    n_nb = F.size(non_blank)
    first = strip_ws(F.element_at(non_blank, 1)["line"])
    last = strip_ws(F.element_at(non_blank, -1)["line"])
    is_array = F.when(n_nb > 0, F.startswith(first, F.lit("[")) & F.endswith(last, F.lit("]"))).otherwise(False)
    text = strip_ws(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"))
    array_messages = F.transform(
        F.from_json(text, T.ArrayType(MESSAGE)),
        lambda m, i: F.struct(
            (i + 1).cast("int").alias("message_no"), F.lit(None).cast("int").alias("line_no"), m.alias("m")
        ),
    )
    # JSON allows white space around a value, so lines are parsed as they are.
    line_messages = F.transform(
        non_blank,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("message_no"),
            x["line_no"].alias("line_no"),
            F.from_json(x["line"], MESSAGE).alias("m"),
        ),
    )
    array_valid = F.exists(F.array(text), lambda t: F.startswith(t, F.lit("[")) & is_json(t))  # joins the lines once
    lines_valid = F.forall(non_blank, lambda x: is_json(x["line"]))
    return files.select(
        "path",
        "landed_at",
        "lines",
        F.size("lines").cast("int").alias("n_lines"),
        is_array.alias("is_array"),
        F.when(is_array, array_valid).otherwise(lines_valid).alias("valid"),
        F.when(is_array, array_messages).otherwise(line_messages).alias("messages"),
    )


def scan_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a table of landing lines without gathering line-framed files.

    Returns ``(files, messages)``: ``files`` has one row per file (path,
    landed_at, n_lines, is_array, valid); ``messages`` has path, landed_at,
    seq, message_no, line_no and the parsed message ``m`` of every valid file.
    ``seq`` orders messages within a file (line number, or array position).

    The per-file facts (framing, blank lines, whether every line parses) are
    computed and stored first. Spark then knows how small that table is and
    broadcasts it, so the lines' text stays where it is: each message of a
    line-framed file is parsed there, and its number is its line number less
    the blank lines before it. Each (path, line_no) is expected once.
    """
    blank = is_blank(F.col("line"))
    # Framing needs only whether the first non-blank line opens with '[' and
    # the last closes with ']', so two booleans per line are aggregated, not lines.
    opens = F.regexp_like(F.col("line"), F.lit(f"^{WS_CLASS}*\\["))
    closes = F.regexp_like(F.col("line"), F.lit(f"\\]{WS_CLASS}*$"))
    with_text = F.when(~blank, F.col("line_no"))
    is_array = F.coalesce(F.min_by(opens, with_text) & F.max_by(closes, with_text), F.lit(False))
    facts = stored(
        lines.groupBy("path").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).cast("int").alias("n_lines"),
            is_array.alias("is_array"),
            F.bool_and(blank | is_json(F.col("line"))).alias("lines_ok"),
            F.collect_set(F.when(blank, F.col("line_no"))).alias("blank_at"),
        ),
        "landing-files",
    )

    array_lines = lines.join(facts.where("is_array").select("path"), "path", "left_semi")
    arrays = parse_files(file_rows(array_lines)).select("path", "landed_at", "valid", "messages")
    array_messages = messages_of(arrays)

    good = facts.where("not is_array and lines_ok").select("path", F.col("landed_at").alias("file_landed_at"), "blank_at")
    number = F.col("line_no") - F.size(F.filter("blank_at", lambda b: b < F.col("line_no")))
    line_messages = (
        lines.where(~blank)
        .join(good, "path")
        .select(
            "path",
            F.col("file_landed_at").alias("landed_at"),
            F.col("line_no").alias("seq"),
            number.cast("int").alias("message_no"),
            "line_no",
            F.from_json(F.col("line"), MESSAGE).alias("m"),
        )
    )

    array_valid = F.coalesce("array_valid", F.lit(False))
    files = facts.join(arrays.select("path", F.col("valid").alias("array_valid")), "path", "left").select(
        "path", "landed_at", "n_lines", "is_array", F.when(F.col("is_array"), array_valid).otherwise(F.col("lines_ok")).alias("valid")
    )
    return files, line_messages.unionByName(array_messages)


def json_documents(lines: DataFrame) -> DataFrame:
    """The JSON texts of the valid files: path, document and whether it is an array of messages or one message."""
    files, _ = scan_lines(lines)
    valid = files.where("valid").select("path", "is_array")
    single = lines.where(~is_blank(F.col("line"))).join(valid.where("not is_array"), "path")
    arrays = file_rows(lines.join(valid.where("is_array"), "path", "left_semi"))
    text = strip_ws(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"))
    return single.select("path", F.col("line").alias("document"), "is_array").unionByName(
        arrays.select("path", text.alias("document"), F.lit(True).alias("is_array"))
    )


def messages_of(parsed: DataFrame) -> DataFrame:
    """One row per message of the valid files: path, landed_at, seq, message_no, line_no, m."""
    return (
        parsed.where("valid")
        .select("path", "landed_at", F.inline("messages"))
        .withColumn("seq", F.coalesce(F.col("line_no"), F.col("message_no")))
    )


def _message_fields(m: str = "m") -> list[Column]:
    c = F.col(m)
    return [
        c["id"].alias("repo_id"),
        c["full_name"].alias("full_name"),
        c["language"].alias("language"),
        c["stars"].alias("stars"),
        F.when(c["closed_issues"].isNotNull(), F.size(c["closed_issues"])).cast("int").alias("n_issues"),
    ]


def json_auto_scan(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Messages of the listed files under any framing; invalid files give nothing."""
    _, messages = scan_lines(lines.where(is_listed(F.col("path"), year)))
    return messages.select("path", "message_no", *_message_fields())


def json_lines_scan(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Messages of the listed line-framed files, one per non-blank line; invalid files give nothing."""
    _, messages = scan_lines(lines.where(is_listed(F.col("path"), year)))
    return messages.where(F.col("line_no").isNotNull()).select("path", "line_no", *_message_fields())


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line that looks like a single-line message ('{"' after trimming).

    ``valid`` tells whether the trimmed line parses as one JSON object; the
    typed fields are null when it does not. Works line by line, no gathering.
    """
    trimmed = strip_ws(F.col("line"))
    cand = lines.select("path", "line_no", trimmed.alias("t")).where(F.startswith(F.col("t"), F.lit('{"')))
    valid = is_json(F.col("t")) & F.startswith(F.col("t"), F.lit("{"))
    parsed = cand.select("path", "line_no", valid.alias("valid"), F.from_json("t", MESSAGE).alias("m"))
    fields = [F.when(F.col("valid"), f) for f in _message_fields()]
    names = ["repo_id", "full_name", "language", "stars", "n_issues"]
    return parsed.select("path", "line_no", "valid", *[f.alias(n) for f, n in zip(fields, names)])


def hour_of_path(path: Column) -> Column:
    """The landing hour written in a path's year=/month=/day=/hour= folders, as a timestamp."""
    pat = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})/"
    parts = [F.regexp_extract(path, pat, i).cast("int") for i in range(1, 5)]
    return F.try_make_timestamp(parts[0], parts[1], parts[2], parts[3], F.lit(0), F.lit(0), F.lit("UTC"))
