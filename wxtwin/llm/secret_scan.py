"""Search for passwords, keys and tokens in texts, with SQL functions only.

Three patterns find secrets by their form: assignments to telling names,
access keys with a known prefix, and long hexadecimal strings.  A battery of
randomness tests finds others.  Long unbroken strings of letters and digits
are candidates; the characters that occur tell the encoding, and with it the
alphabet.  Each candidate is tested for

* even use of the alphabet (chi-squared),
* the number of runs above and below the middle of the alphabet,
* correlation of neighbouring characters,
* and in strings without a digit, how common their letters are in words.

Strings without any letter are numbers or lines, and no candidates.

A string that was not drawn at random fails.  Candidates of one encoding and
similar length are judged together, since a longer string gives the tests more
to go by: the Benjamini-Hochberg procedure decides how small a p-value must be
to clear a string, so that at most a chosen share of the cleared ones were
random after all.  The rest are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encoding, the strings that are in it, and its alphabet; the first match counts.
ENCODINGS = (
    ("letters", "^[a-z]+$", UPPER.lower()),
    ("LETTERS", "^[A-Z]+$", UPPER),
    ("Letters", "^[^0-9]+$", UPPER + UPPER.lower() + "+/"),
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("HEX", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("lower", "^[0-9a-z]+$", DIGITS + UPPER.lower()),
    ("upper", "^[0-9A-Z]+$", DIGITS + UPPER),
    ("base64", "", DIGITS + UPPER + UPPER.lower() + "+/"),
)
COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"     # letters by their frequency in words
BINS_PER_UNIT = 50         # of the logarithm of a p-value


SPANS = "array<struct<start:bigint,kind:int,stop:bigint>>"
UTF32_MARK = b"\x00\x00\xfe\xff"     # the byte order mark, which decoding removes


def _running(items: F.Column, combined: Callable[[F.Column, F.Column], F.Column]) -> F.Column:
    """Combine each item of an array with all before it, as in a running sum.

    Every step combines items twice as far apart as the step before, so the
    time grows with ``n log n``.  ``combined`` takes an item and an earlier one.
    """
    def step(a: F.Column, apart: F.Column) -> F.Column:
        return F.when(F.size(a) > apart, F.transform(
            a, lambda x, i: F.when(i >= apart, combined(x, a[i - apart])).otherwise(x))).otherwise(a)

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), items, step)


def _matches(text: F.Column, pattern: str) -> F.Column:
    """``start``, ``stop`` (exclusive, in characters) and ``s`` of all matches
    in order; null when there is none."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))
    # Each match with its length and that of the text since the match before.
    sized = F.transform(F.filter(pieces, lambda p: p["hit"].isNotNull()), lambda p: F.struct(
        (F.length(p["gap"]) + F.length(p["hit"])).cast("long").alias("stop"), p["hit"].alias("s")))
    placed = _running(sized, lambda m, before: F.struct((m["stop"] + before["stop"]).alias("stop"), m["s"].alias("s")))
    return F.when(text.rlike(pattern), F.transform(placed, lambda m: F.struct(
        (m["stop"] - F.length(m["s"])).alias("start"), m["stop"].alias("stop"), m["s"].alias("s"))))


def _spans(kind: str, matches: F.Column) -> F.Column:
    return F.coalesce(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["stop"].alias("stop"))),
        F.expr(f"cast(array() as {SPANS})"))


def _upper_tail(z: str) -> str:
    """Upper tail of the standard normal distribution (within 0.0002)."""
    z = f"greatest(-8D, least(8D, {z}))"
    return f"1 / (1 + exp(1.5976 * {z} + 0.07056 * pow({z}, 3)))"


def tested(candidates: DataFrame) -> DataFrame:
    """Add to candidates (column ``s``) their ``encoding``, length ``n`` and
    ``p``, the smallest p-value of the tests times their number."""
    encoding = " ".join(f"WHEN s RLIKE '{p}' THEN '{e}'" for e, p, _ in ENCODINGS)
    alphabet = " ".join(f"WHEN '{e}' THEN '{a}'" for e, _, a in ENCODINGS)
    return (candidates
            .selectExpr("*", f"CASE {encoding} END AS encoding",
                        # "-" and "_" are the last two characters of one base64 alphabet.
                        "translate(s, '-_=', '+/') AS plain")
            .selectExpr("*", "length(plain) AS n", f"CASE encoding {alphabet} END AS alphabet")
            .selectExpr("*", "length(alphabet) AS k",
                        "transform(split(plain, ''), c -> locate(c, alphabet) - 1) AS x",
                        "if(lower(encoding) = 'letters', split(translate(lower(plain), '+/', ''), ''), null)"
                        " AS letters")
            .selectExpr("*", "aggregate(x, 0D, (a, v) -> a + v) / n AS mean",
                        "size(filter(x, v -> 2 * v >= k)) AS high")
            .selectExpr(
                "*",
                "k / n * aggregate(array_distinct(x), 0D, (a, v) -> a + pow(size(filter(x, u -> u = v)), 2))"
                " - n AS chi_squared",
                "1 + aggregate(sequence(1, n - 1), 0, (a, i) -> a + "
                "if((2 * x[i] >= k) != (2 * x[i - 1] >= k), 1, 0)) AS runs",
                "1 + 2D * high * (n - high) / n AS expected_runs",
                "aggregate(sequence(1, n - 1), 0D, (a, i) -> a + (x[i] - mean) * (x[i - 1] - mean)) AS near",
                "aggregate(x, 0D, (a, v) -> a + (v - mean) * (v - mean)) AS spread")
            .selectExpr(
                "*",
                f"{_upper_tail('(chi_squared - k + 1) / sqrt(2D * (k - 1) * (n - 1) / n)')} AS p_even",
                # All characters on one side: no random string of this length.
                "coalesce(2 * " + _upper_tail("try_divide(abs(runs - expected_runs), sqrt((expected_runs - 1)"
                                              " * (expected_runs - 2) / (n - 1)))") + ", 0D) AS p_runs",
                f"coalesce(2 * {_upper_tail('try_divide(abs(near), spread) * sqrt(n)')}, 0D) AS p_serial",
                # Ranks of random letters have a mean of 13.5 and a variance of 56.25.
                "if(letters IS NULL, null, " + _upper_tail(f"aggregate(letters, 0D, (a, c) -> a + 13.5D - locate(c, '{COMMON_FIRST}'))"
                            " / sqrt(56.25D * size(letters))") + ") AS p_words")
            .withColumn("p", F.least(F.lit(1.0), F.when(F.col("letters").isNull(), 3).otherwise(4)
                                     * F.least("p_even", "p_runs", "p_serial", "p_words")))
            .select(*candidates.columns, "encoding", "n", "p"))


def unclear(candidates: DataFrame, share: float = 0.05) -> DataFrame:
    """The tested candidates that cannot be cleared of being random.

    P-values are counted in narrow bins for each encoding and doubling of the
    length, so only the counts are ordered, not the candidates.
    """
    binned = candidates.withColumn("band", F.floor(F.log2("n"))).withColumn(
        "bin", F.floor(F.least(F.lit(20.0), -F.log(F.greatest(F.lit(1e-12), "p"))) * BINS_PER_UNIT))
    counts = binned.groupBy("encoding", "band", "bin").count()
    group = Window.partitionBy("encoding", "band")
    cleared = (counts.withColumn("as_small", F.sum("count").over(group.orderBy(F.desc("bin"))))
               .withColumn("all", F.sum("count").over(group))
               .where(F.exp(-F.col("bin") / BINS_PER_UNIT) <= share * F.col("as_small") / F.col("all"))
               .groupBy("encoding", "band").agg(F.min("bin").alias("from_bin")))
    return (binned.join(cleared, ["encoding", "band"], "left")
            .where(F.col("from_bin").isNull() | (F.col("bin") < F.col("from_bin"))))


def find_secrets(docs: DataFrame, work_dir: str) -> DataFrame:
    """Secrets in every text: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text) and ``spans``, an array of ``start``, ``kind`` (index into ``KINDS``)
    and ``stop`` in order.

    Positions count characters from 0, ``stop`` is exclusive.  ``docs`` has
    ``doc_id`` and ``text``; each of its rows gives one, also where ids repeat
    or are null.  Null and empty texts have no span, and an empty table gives
    an empty one.  Texts are searched whole, in time about linear in their
    length and their number of matches.
    Strings that a pattern found are not reported again as random.  What the
    texts are searched for once is stored in ``work_dir``, which must not exist.
    """
    text = F.coalesce("text", F.lit(""))
    value = F.regexp_extract
    docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.filter(_matches(text, ASSIGN), lambda m: F.length(value(m["s"], ASSIGN, 1)) >= 6).alias("assign"),
        _matches(text, ACCESS).alias("access"), _matches(text, HEX).alias("hex"),
        F.filter(_matches(text, CANDIDATE),
                 lambda m: m["s"].rlike("[A-Za-z]")).alias("candidates"),
    ).write.parquet(work_dir)
    found = docs.sparkSession.read.parquet(work_dir)
    candidates = found.select("doc_id", "text_hash", F.explode("candidates").alias("c"))
    random = (unclear(tested(candidates.select("doc_id", "text_hash", "c.*")))
              .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
              .agg(F.collect_set(F.struct("start", "stop", "s")).alias("random")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spans = F.concat(*[_spans(k, F.col(k)) for k in KINDS[:3]], _spans("random", F.col("random")))
    return (found.join(random, same, "left")
            .select("doc_id", "text_hash", _without_known(F.array_sort(spans)).alias("spans")))


def _without_known(spans: F.Column) -> F.Column:
    """Drop random spans that lie within the span of a pattern.  ``spans`` is
    sorted, so that only earlier ones can hold a span."""
    is_random = KINDS.index("random")
    reach = _running(
        F.transform(spans, lambda s: F.struct(
            s.alias("span"), F.when(s["kind"] < is_random, s["stop"]).otherwise(F.lit(0)).alias("reach"))),
        lambda x, before: F.struct(x["span"].alias("span"), F.greatest(x["reach"], before["reach"]).alias("reach")))
    return F.transform(F.filter(reach, lambda x: (x["span"]["kind"] < is_random) | (x["span"]["stop"] > x["reach"])),
                       lambda x: x["span"])


def redacted(text: F.Column, spans: F.Column, put: str = "[secret]") -> F.Column:
    """``text`` with each span, or run of overlapping spans, replaced.

    ``spans`` is in order; without any, the text stays.  The text is cut in a
    form with four bytes per character, in which every position is found at
    once; it may have up to 500 million characters.
    """
    reach = _running(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"))),
                     lambda s, before: F.struct(s["start"].alias("start"),
                                                F.greatest(s["stop"], before["stop"]).alias("stop")))

    def cut(row: F.Column) -> F.Column:
        def part(start: F.Column, stop: F.Column) -> F.Column:
            piece = F.substring(row["chars"], (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int"))
            return F.decode(F.concat(F.lit(UTF32_MARK), piece), "UTF-32")

        after = F.transform(row["reach"], lambda s, i: F.struct(
            F.when(i > 0, row["reach"][i - 1]["stop"]).otherwise(F.lit(0)).alias("at"), s["start"].alias("start")))
        last = F.coalesce(F.try_element_at(row["reach"], F.lit(-1))["stop"], F.lit(0))
        return F.concat(
            F.array_join(F.transform(F.filter(after, lambda p: p["start"] >= p["at"]),
                                     lambda p: F.concat(part(p["at"], p["start"]), F.lit(put))), ""),
            part(last, F.length(row["chars"]) / 4))

    # A lambda's variable is computed once, not again for every span.
    return F.transform(F.array(F.struct(F.encode(text, "UTF-32").alias("chars"), reach.alias("reach"))), cut)[0]


def listed(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["stop"])), ",")
