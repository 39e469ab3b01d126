"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on.  Turns are marked as
``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside a text get a
backslash after their first character, and one more if they already had some,
so that the text can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates give a meaning.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?<SYS>>"
_PLAIN = rf"(<)(\\*)({CONTROL})|(\[)(\\*)(/?INST\])"
_GUARDED = rf"(<)\\(\\*)({CONTROL})|(\[)\\(\\*)(/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1$4\\$2$5$3$6")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _GUARDED, "$1$4$2$5$3$6")


def _lone() -> Column:
    """A number for each row without a conversation id, which keeps such rows apart in a grouping."""
    return F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 1), ``n_turns`` in it, the formatted
    ``text``, and the code points ``loss_start`` to ``loss_end`` of it, from 0, that
    are trained on, and ``is_last`` for the example that holds all turns.  If turns follow the last reply, or there is no reply, a last
    example without a loss span holds all turns, so that none is lost.

    A null text or role is empty.  Turns with one number follow each other by role
    and text, repeated rows stay, and each row without a conversation id is a
    conversation of its own.  Other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = conversations.select(
        "conv_id", _lone(), F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head")).alias("t")
    )
    whole = turns.groupBy("conv_id", "lone").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    whole = whole.withColumn("parts", F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))))
    ends = F.transform("turns", lambda t, i: F.struct((i + 1).alias("n"), (t["role"] == "assistant").alias("reply"), F.char_length(t["text"]).alias("size")))
    last = F.size("turns")
    each = whole.select("conv_id", "parts", F.posexplode(F.filter(ends, lambda e: e["reply"] | (e["n"] == last))).alias("at", "end"))
    each = each.select("conv_id", (F.col("at") + 1).alias("example"), "end.*", (F.col("end.n") == F.size("parts")).alias("is_last"), F.array_join(F.slice("parts", 1, F.col("end.n")), "").alias("text"))
    stop = F.char_length("text") - len(END)
    return each.select(
        "conv_id", "example", F.col("n").alias("n_turns"), "text", F.when(F.col("reply"), stop - F.col("size")).alias("loss_start"), F.when(F.col("reply"), stop).alias("loss_end"), "is_last",
    )


def turns_of(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    cut = len(START) + 1
    return F.transform(
        marked,
        lambda t: F.struct(
            F.url_decode(F.substring(F.substring_index(t, "\n", 1), cut, 1 << 30)).alias("role"),
            unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text"),
        ),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of all text under the loss mask, read from the examples.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_sha256`` the trained texts in order, with nothing between them.  An
    example without a conversation id is a conversation of its own.
    """
    start = F.col("loss_start")
    trained = unescape(F.substring("text", start + 1, F.col("loss_end") - start))
    rows = examples.select(
        "conv_id", _lone(), F.struct("example", trained.alias("trained")).alias("reply"), F.char_length("text").cast("long").alias("chars"),
        F.when(start.isNull() | F.col("is_last"), F.col("text")).alias("whole"),
    )
    each = rows.groupBy("conv_id", "lone").agg(
        F.array_sort(F.collect_list("reply")).alias("replies"), F.element_at(F.collect_list("whole"), 1).alias("whole"),
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_examples"),
    )
    each = each.withColumn("turns", turns_of(F.col("whole"))).withColumn("loss", F.array_join(F.transform("replies", lambda r: r["trained"]), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return each.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples",
    )
