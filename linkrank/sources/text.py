"""Parsers for graph and rank text files held as lines: ``(file, pos, line)``.

``pos`` is the byte offset of a line in its file, so ``(file, pos)`` identifies a line and orders
the lines of a file. Every parser is a set of built-in column expressions over the lines (no Python
per row) and returns the typed rows together with a quarantine of malformed lines
``(file, pos, line, reason)``. The lines may come from a table or from :func:`read_text_lines`.

Formats:

* edge list (``*-links.txt``): ``src<TAB>dst``, further fields ignored; ``#`` starts a comment.
* positional adjacency (``*.graph-txt``): a header line, then line ``k`` lists node ``k``'s
  out-neighbours separated by spaces; a blank line means no out-links but uses up id ``k``.
* numbered adjacency (``*.numbered``): ``id.n1 n2 ...``; the header is ``-1.<count>``.
* rank files: ``id,rank`` (best first) or, for files named ``random-*``, ``id;rank`` (by id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.columns import clean_line, decimal_double, decimal_long
from linkrank.operators.sizing import bounded_broadcast

EDGE_LIST_SUFFIX = "-links.txt"
POSITIONAL_SUFFIX = ".graph-txt"
NUMBERED_SUFFIX = ".numbered"
WALK_RANK_PREFIX = "random-"
# Lines are numbered in buckets of this many bytes of file offset; a bucket is one window group.
LINE_BUCKET_BYTES = 1 << 24


class MalformedLineError(ValueError):
    """Raised by a parser in ``on_error="fail"`` mode for the first malformed line."""


@dataclass
class Parsed:
    """Typed rows of a parser and the lines it set aside."""

    rows: DataFrame
    quarantine: DataFrame

    def write_quarantine(self, path: str) -> None:
        """Write the malformed lines ``(file, pos, line, reason)`` as a Parquet table, refusing an existing path."""
        self.quarantine.write.mode("errorifexists").parquet(path)

    def check(self, on_error: str) -> "Parsed":
        """``on_error="fail"`` raises on the first malformed line (by file, pos); ``"quarantine"`` keeps going."""
        if on_error == "fail":
            first = self.quarantine.orderBy("file", "pos").limit(1).collect()
            if first:
                r = first[0]
                raise MalformedLineError(f"{r['file']} at byte {r['pos']}: {r['reason']}: {r['line']!r}")
        elif on_error not in ("quarantine", "drop"):
            raise ValueError("on_error must be 'fail', 'quarantine' or 'drop'")
        return self


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file, pos, line)`` rows, ``pos`` being each line's byte offset.

    Offsets are rebuilt from line lengths (every line ends with one ``\\n``): inside each input
    split by a window over that split's lines, and across splits from a small table holding the
    byte length of every split's lines. A split's first line starts where the previous split's
    lines end, so no task ever sees more than one split.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"))
    raw = raw.withColumn("_len", F.octet_length("line") + 1)
    in_split = Window.partitionBy("file", "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = raw.withColumn("_rel", F.coalesce(F.sum("_len").over(in_split), F.lit(0)))
    sizes = raw.groupBy("file", "_block").agg(F.sum("_len").alias("_size"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return local.join(bounded_broadcast(starts), ["file", "_block"]).select(
        "file", (F.col("_start") + F.col("_rel")).alias("pos"), "line")


def _suffix(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("file").endswith(suffix))


def _tokens(text: Column) -> Column:
    """Split on runs of spaces; an empty text gives no tokens."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " +"))


def _all_decimal(tokens: Column, signed: bool = False) -> Column:
    pattern = r"^-?[0-9]+\z" if signed else r"^[0-9]+\z"
    return F.forall(tokens, lambda t: t.rlike(pattern) & t.try_cast("bigint").isNotNull())


def _long_array(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: t.try_cast("bigint"))


# ---------------------------------------------------------------- edge lists

def classify_edge_lines(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Classify edge-list lines: ``(file, pos, line, kind, src, dst)``.

    ``kind`` is ``blank``, ``comment``, ``valid`` or ``malformed``. A valid line has two first
    tab-separated fields that are unsigned decimal integers within 64 bits (leading zeros allowed), or
    with ``id_type="string"`` any two non-empty fields, kept as text.
    """
    if id_type not in ("long", "string"):
        raise ValueError("id_type must be 'long' or 'string'")
    read_id = decimal_long if id_type == "long" else (lambda field: F.when(field != "", field))
    text = clean_line("line")
    fields = F.split(text, "\t", -1)
    src = read_id(F.get(fields, 0))
    dst = read_id(F.get(fields, 1))
    kind = (F.when(text == "", "blank").when(text.startswith("#"), "comment")
            .when(src.isNotNull() & dst.isNotNull(), "valid").otherwise("malformed"))
    return lines.select("file", "pos", "line", kind.alias("kind"), src.alias("src"), dst.alias("dst"))


def parse_edge_list(lines: DataFrame, on_error: str = "quarantine", id_type: str = "long") -> Parsed:
    """Edges ``(file, pos, src, dst)`` of ``*-links.txt`` lines, one per valid line.

    Blank and comment lines are skipped; malformed lines (no tab, non-numeric or out-of-range
    fields) go to the quarantine.
    """
    kinds = classify_edge_lines(_suffix(lines, EDGE_LIST_SUFFIX), id_type)
    rows = kinds.where(F.col("kind") == "valid").select("file", "pos", "src", "dst")
    bad = kinds.where(F.col("kind") == "malformed").select(
        "file", "pos", "line", F.lit("fields are not two ids").alias("reason"))
    return Parsed(rows, bad).check(on_error)


def edge_list_report(lines: DataFrame) -> DataFrame:
    """Per edge-list file: ``(file, lines, blank, comments, valid, malformed)``."""
    kinds = classify_edge_lines(_suffix(lines, EDGE_LIST_SUFFIX))
    return kinds.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("kind") == "malformed", 1)).alias("malformed"))


# ------------------------------------------------------------ line numbering

def number_lines(lines: DataFrame, bucket_bytes: int = LINE_BUCKET_BYTES) -> DataFrame:
    """Add ``line_no``: the 0-based place of each line in its file by ``pos``.

    Lines are grouped into buckets of ``bucket_bytes`` of file offset. A small table of line counts
    per (file, bucket) gives each bucket its first line number, and lines are numbered inside their
    bucket by a window. No task ever holds more than one bucket, however large a file is, and the
    result does not depend on how the lines were split for reading.
    """
    bucketed = lines.withColumn("_bucket", F.floor(F.col("pos") / bucket_bytes))
    counts = bucketed.groupBy("file", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    in_bucket = Window.partitionBy("file", "_bucket").orderBy("pos")
    numbered = bucketed.join(bounded_broadcast(offsets), ["file", "_bucket"])
    return numbered.withColumn(
        "line_no", (F.col("_first") + F.row_number().over(in_bucket) - 1).cast("bigint")
    ).drop("_bucket", "_first")


# --------------------------------------------------------- adjacency formats

def parse_adjacency(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Rows ``(file, src, dsts)`` of positional ``*.graph-txt`` lines.

    The first line of a file is its header and is not parsed. The ``k``-th line after it belongs to
    node ``k``; blank lines use up their id and give no row. Neighbours keep line order and
    repeats. A non-integer token quarantines the line.
    """
    numbered = number_lines(_suffix(lines, POSITIONAL_SUFFIX)).where(F.col("line_no") > 0)
    text = clean_line("line")
    toks = _tokens(text)
    parsed = numbered.select("file", "pos", "line", (F.col("line_no") - 1).alias("src"),
                             toks.alias("_toks"), (text == "").alias("_blank"))
    ok = _all_decimal(F.col("_toks"), signed=True)
    rows = parsed.where(~F.col("_blank") & ok).select("file", "src", _long_array(F.col("_toks")).alias("dsts"))
    bad = parsed.where(~F.col("_blank") & ~ok).select(
        "file", "pos", "line", F.lit("neighbour is not a decimal id").alias("reason"))
    return Parsed(rows, bad).check(on_error)


def adjacency_headers(lines: DataFrame, suffix: str = POSITIONAL_SUFFIX) -> DataFrame:
    """The header line of each positional file, cleaned: ``(file, header)``."""
    numbered = number_lines(_suffix(lines, suffix)).where(F.col("line_no") == 0)
    return numbered.select("file", clean_line("line").alias("header"))


def parse_numbered(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Rows ``(file, src, dsts)`` of numbered ``*.numbered`` lines; header lines (id -1) give none.

    ``id.`` alone gives an empty neighbour array. A line without a dot, or with a non-integer id or
    token, is quarantined. :func:`numbered_headers` returns the declared counts.
    """
    cls = _classify_numbered(_suffix(lines, NUMBERED_SUFFIX))
    rows = cls.where(F.col("_ok") & (F.col("src") != -1)).select("file", "src", _long_array(F.col("_toks")).alias("dsts"))
    bad = cls.where(~F.col("_ok")).select("file", "pos", "line", F.lit("not 'id.' followed by decimal ids").alias("reason"))
    return Parsed(rows, bad).check(on_error)


def _classify_numbered(lines: DataFrame) -> DataFrame:
    text = clean_line("line")
    has_dot = F.instr(text, ".") > 0
    head = F.substring_index(text, ".", 1)
    rest = F.when(has_dot, F.substr(text, F.instr(text, ".") + 1)).otherwise(F.lit(""))
    toks = _tokens(F.ltrim(rest))
    src = decimal_long(head, signed=True)
    return lines.select("file", "pos", "line", src.alias("src"), toks.alias("_toks"),
                        (has_dot & src.isNotNull() & _all_decimal(toks, signed=True)).alias("_ok"))


def numbered_headers(lines: DataFrame) -> DataFrame:
    """Declared node count of each numbered file, from its ``-1.<count>`` line: ``(file, n)``."""
    cls = _classify_numbered(_suffix(lines, NUMBERED_SUFFIX))
    return cls.where(F.col("_ok") & (F.col("src") == -1)).select(
        "file", F.get(_long_array(F.col("_toks")), 0).alias("n"))


# --------------------------------------------------------------- rank files

def parse_rank_lines(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Scores ``(file, pos, id, rank)`` of rank-file lines.

    Files named ``random-*`` separate id and rank with ``;``, others with ``,``. Empty lines are
    skipped; anything but a decimal id, the separator and a decimal number (exponent notation
    allowed) is quarantined. Scores keep the precision they were written with.
    """
    text = clean_line("line")
    sep = F.when(F.col("file").rlike(r"(^|/)random-"), F.lit(";")).otherwise(F.lit(","))
    parts = F.split(text, sep, -1)
    ok_shape = F.size(parts) == 2
    rid = decimal_long(F.get(parts, 0), signed=True)
    score = decimal_double(F.get(parts, 1))
    cls = lines.select("file", "pos", "line", (text == "").alias("_empty"),
                       F.when(ok_shape, rid).alias("id"), F.when(ok_shape, score).alias("rank"))
    good = F.col("id").isNotNull() & F.col("rank").isNotNull()
    rows = cls.where(~F.col("_empty") & good).select("file", "pos", "id", "rank")
    bad = cls.where(~F.col("_empty") & ~good).select(
        "file", "pos", "line", F.lit("not an id, separator and decimal score").alias("reason"))
    return Parsed(rows, bad).check(on_error)
