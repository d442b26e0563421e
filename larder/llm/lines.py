"""Removal of lines that repeat across documents, exactly or nearly."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.storage import Workspace
from larder.operators.components import connected_components

#: Lines meet by length: a band ends where its lines are this much longer than where it begins.
BAND = 1.12
#: Lines are cut into about ten pieces, but into none shorter than this.
PIECE = 64
#: About so many segments of lines are held in memory at once.
SEGMENTS = 1_000_000
#: Large tables are searched in so many turns, each over some of the bands: only their pieces lie on disk at once.
TURNS = 6
#: Fewer turns are taken where they would have fewer lines than this.
TURN = 50_000


def normalised_line(line: Column) -> Column:
    """Letters and digits in lower case, with one space for everything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def band_of(length: Column) -> Column:
    return F.floor(F.log(length) / F.log(F.lit(BAND))).cast("int")


def bands(lines: dict[int, int], percent: int) -> Column:
    """(run, width, shares) of each band of lengths, given how many lines lie in it.

    ``run`` is how many equal letters bring lines together, ``width`` that of a piece, and
    ``shares`` how many parts the longer lines are dealt into, each of which meets all shorter ones.
    """
    differ, found = 100 - percent, []
    segment = 100 // max(1, differ) + 1
    for band in range(max(lines, default=0) + 1):
        low, high = int(BAND**band), int(BAND ** (band + 1))
        run = min(n // (n * differ // 100 + 1) for n in range(low, low + segment + 1))
        width = max(PIECE, high // 10)
        longer = sum(count for other, count in lines.items() if low <= BAND ** (other + 1) and BAND**other * percent <= (high + 1) * 100)
        held = longer * ((width + high * differ // 100) // segment + 1)
        found.append(F.struct(F.lit(max(1, run)).alias("run"), F.lit(width).alias("width"), F.lit(held // SEGMENTS + 1).alias("shares")))
    return F.array(*found)


#: Joins run on tables that are dealt by a part of the join's keys, without dealing them again.
WHERE_PIECES_LIE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
#: What a query has shuffled is removed as soon as its result is stored.
TIDY = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """The session with other settings for a while."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def candidate_pairs(forms: DataFrame, percent: int) -> list[DataFrame]:
    """(print, other) for all pairs of forms within the edit limit, and some others; one table for each turn.

    With at most k edits, one of k + 1 segments of the longer form stands unchanged in the
    other.  More is true of one of them: the j segments that end with it hold fewer than j
    edits, for every j.  So it has moved by no more letters than there are segments before
    it, and the two segments before it are nearly equal as well.

    Forms are dealt by length and in pieces, and runs of letters are made and compared where the pieces lie.
    """
    sized = forms.withColumn("n", F.length("form"))
    lines = {r.band: r["count"] for r in sized.groupBy(band_of(F.col("n")).alias("band")).count().collect()}
    turns = min(TURNS, sum(lines.values()) // TURN + 1)
    return [_pairs_of_bands(sized, percent, bands(lines, percent), sum(lines.values()) // turns, f"band % {turns} = {turn}") for turn in range(turns)]


def _pairs_of_bands(sized: DataFrame, percent: int, table: Column, count: int, chosen: str) -> DataFrame:
    """The candidate pairs whose shorter form, of about ``count``, lies in one of the ``chosen`` bands."""
    segment, tasks = 100 // max(1, 100 - percent) + 1, min(2000, count // 1000 + 8)
    sized = sized.withColumn("id", F.xxhash64("print"))
    cut = lambda banded: banded.filter(chosen).withColumn("of", F.get(table, F.col("band"))).select("*", "of.*").withColumn(
        "piece", F.explode(F.expr("sequence(0, cast((n - 1) div width as int))")))
    edge = "cast({} * bigint(n) div (most + 1) as int)".format  # where a segment begins

    shorter = cut(sized.withColumn("band", band_of(F.col("n")))).withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
    shorter = shorter.withColumn("start", F.expr(f"greatest(0, piece * width - {2 * segment})")).selectExpr(
        "hash(band, piece, share) as cell", "print as other", "id as other_id", "n as m", "run", "piece * width as low", "least((piece + 1) * width, n) - 1 as high", "start",
        "substring(form, start + 1, (piece + 1) * width + run - start) as text")
    runs = shorter.repartition(tasks, "cell").withColumn("code", F.encode("text", "UTF-32")).withColumn(
        "last", F.expr("least(high, start + length(code) div 4 - run)")).filter("low <= last").withColumn(
        "at", F.explode(F.sequence("low", "last"))).selectExpr(
        "cell", "hash(substring(code, 4 * (at - start) + 1, 4 * run)) as key", "other", "other_id", "m", "at", "start", "text")

    longer = sized.withColumn("most", F.expr(f"cast(n * {100 - percent}L div 100 as int)")).filter("most > 0")
    longer = cut(longer.withColumn("band", F.explode(F.sequence(band_of(F.col("n") - F.col("most")), band_of(F.col("n"))))))
    # The segments that may have moved into the piece.
    longer = longer.withColumn("size", F.expr("n / (most + 1)")).withColumns({
        "low": F.expr("cast(greatest(0, piece * width / (size + 1), (piece * width - most / 2) / size) as int)"),
        "high": F.expr("cast(least(most, ceil(((piece + 1) * width + 1) / greatest(size - 1, 0.01))) as int)")}).filter("low <= high")
    longer = longer.withColumn("start", F.expr(edge("greatest(low - 2, 0)"))).selectExpr(
        "hash(band, piece, cast(pmod(hash(print), shares) as int)) as cell", "print", "id", "n", "most", "run", "low", "high", "start",
        f"substring(form, start + 1, {edge('(high + 1)')} - start) as text")
    segments = longer.repartition(tasks, "cell").withColumn("code", F.encode("text", "UTF-32")).withColumn("k", F.explode(F.sequence("low", "high"))).withColumns(
        {"place": F.expr(edge("k")), "first": F.expr(edge("greatest(k - 2, 0)"))}).selectExpr(
        "cell", "hash(substring(code, 4 * (place - start) + 1, 4 * run)) as key", "print", "id", "n", "most", "k", "place",
        "substring(text, first - start + 1, place - first) as led")

    met = runs.join(segments.hint("shuffle_hash"), ["cell", "key"]).filter(
        "m <= n and abs(at - place) <= k and abs(at - place) + abs(m - at - n + place) <= most and other_id <> id")
    led = "substring(text, greatest(at - length(led), 0) - start + 1, least(at, length(led)))"
    return met.filter(f"levenshtein(led, {led}, 2 * least(k, 2)) >= 0").select("print", "other")


def differing_part(a: str, b: str) -> Column:
    """(a, b): what two forms hold between the words they begin with and the words they end with alike.

    Each word is followed by its space.  The edit distance of these parts is that of the whole forms.
    """
    def cut(both):
        x, y = both["x"], both["y"]
        alike = lambda x, y: F.coalesce(F.nullif(F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False), F.lit(0)) - 1, F.size(x)).cast("int")
        return F.struct(x.alias("x"), y.alias("y"), alike(x, y).alias("head"), alike(F.reverse(x), F.reverse(y)).alias("tail"))

    def rest(words, other, head, tail):
        end = F.least(tail, F.size(words) - head, F.size(other) - head)  # the two ends must not overlap
        return F.array_join(F.concat(F.slice(words, head + 1, F.size(words) - head - end), F.array(F.lit(""))), " ")

    step = lambda of, function: F.get(F.transform(F.array(of), function), F.lit(0))  # each step is evaluated once
    words = F.struct(F.split(a, " ").alias("x"), F.split(b, " ").alias("y"))
    return step(step(words, cut), lambda at: F.struct(
        rest(at["x"], at["y"], at["head"], at["tail"]).alias("a"), rest(at["y"], at["x"], at["head"], at["tail"]).alias("b")))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """(doc_id, mark, line, kept_doc_id, kept_line) for each line that repeats one kept elsewhere.

    Lines are compared in normal form.  Two are the same if their forms are equal, or if
    their edit distance is at most 100 - ``percent`` per cent of the longer.  All such pairs
    are found.  Of all lines that such links connect, the first by document id and line
    number (from 0) is kept.

    ``mark`` is a hash of the text, which tells rows that share an id apart; wholly equal
    rows count as one.  Lines without letters or digits never repeat anything.  Null texts
    have no lines, documents without an id are left alone, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "lines")
    texts = docs.filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("mark")).alias("doc"), F.col(text).cast("string").alias("text"))
    exploded = texts.select("doc", F.posexplode(F.transform(F.split("text", "\n"), normalised_line)).alias("line", "form")).filter("form <> ''")
    exploded = exploded.withColumn("print", F.unhex(F.md5("form")))
    lines = work.keep(exploded.drop("form"), "lines")
    with settings(docs.sparkSession, TIDY):
        forms = work.keep(exploded.groupBy("print", "form").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies")), "forms")
        groups = connected_components(_near_forms(forms.select("print", "form"), percent, work), work.keep).withColumnRenamed("node", "print")
    forms = forms.drop("form")
    told = forms.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    kept = told.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).filter("copies > 1")
    kept = told.select("print", "component").join(kept, "component").select("print", "kept")
    return lines.select("doc", "line", "print").join(kept, "print").filter(F.struct("doc", "line") != F.col("kept")).select(
        F.col("doc.id").alias(doc_id), "doc.mark", "line", F.col("kept.doc.id").alias(f"kept_{doc_id}"), F.col("kept.line").alias("kept_line"))


def _near_forms(forms: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs of forms whose edit distance is small enough, as links (src, dst)."""
    with settings(forms.sparkSession, WHERE_PIECES_LIE):
        pairs = reduce(DataFrame.unionByName, [work.keep(turn.distinct(), "pairs") for turn in candidate_pairs(forms, percent)])
    found = forms.join(pairs.select(F.explode(F.array("print", "other")).alias("print")).distinct(), "print", "left_semi")
    found = work.keep(found, "texts")
    both = pairs.join(found.withColumnRenamed("form", "a"), "print").join(found.select(F.col("print").alias("other"), F.col("form").alias("b")), "other")
    most = F.floor(F.greatest(F.length("a"), F.length("b")) * (100 - percent) / 100).cast("int")
    parts = both.select("print", "other", most.alias("most"), differing_part("a", "b").alias("part"))
    near = F.expr("levenshtein(part.a, part.b, most)") >= 0
    return work.keep(parts.filter(near).select(F.col("print").alias("src"), F.col("other").alias("dst")), "links")


def strip_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """All ``docs`` with the text that ``repeated_lines`` leaves, and ``removed``: (line, kept_doc_id, kept_line) of each line gone.

    ``removed`` is null where nothing was.  Of wholly equal rows (id and text) one stays.
    """
    gone = repeated_lines(docs, doc_id, text, percent)
    gone = gone.groupBy(F.col(doc_id).alias("_doc"), F.col("mark").alias("_mark")).agg(
        F.sort_array(F.collect_set(F.struct("line", f"kept_{doc_id}", "kept_line"))).alias("removed"))
    marked = docs.drop("removed").withColumn("_own", F.xxhash64(text))
    again = marked.filter(F.col(doc_id).isNotNull()).groupBy(doc_id, "_own").count().filter("count > 1").drop("count")
    if again.limit(1).count():
        once = marked.join(again, [doc_id, "_own"], "left_semi").dropDuplicates([doc_id, "_own"])
        marked = marked.join(again, [doc_id, "_own"], "left_anti").unionByName(once)
    joined = marked.join(gone, (F.col(doc_id) == F.col("_doc")) & (F.col("_own") == F.col("_mark")), "left")
    left = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("removed.line", k))
    changed = F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.withColumn(text, changed).select(*[c for c in docs.columns if c != "removed"], "removed")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that have no other lines.

    All columns stay as they are but for the text.
    """
    stripped = strip_repeated_lines(docs, doc_id, text, percent)
    return stripped.filter(F.col("removed").isNull() | (normalised_line(F.col(text)) != "")).select(docs.columns)
