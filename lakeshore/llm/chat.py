"""Chat conversations as training text with a loss mask.

A template declares, for each role, which roles may come before it and
whether its text counts towards the loss. The roles form a finite-state
machine: the state is the role of the last turn. Formatted text is a list of
segments, each with a loss flag; markers around turns never count.

Control strings inside a text are written as codes of two characters, so the
formatted text holds a marker only where a turn begins or ends, and reading it
back gives the very same turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: role: (roles that may precede it; "" is the start, whether its text is learned)
ROLES = {
    "system": (("",), False),
    "user": (("", "system", "assistant"), False),
    "assistant": (("user",), True),
}
OPEN, NAMED, CLOSE = "### ", ":\n", "</turn>\n"
#: control string: its code inside a text; the backslash comes first, so every other code is unmistakable
CODES = {"\\": "\\s", "###": "\\h", "</turn>": "\\t"}


def escape(text: Column) -> Column:
    """Write control strings as codes."""
    for control, code in CODES.items():
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for control, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, roles: dict = ROLES) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments`` and ``formatted``.

    ``turns`` has (conv_id, turn, role, text). Turns are put in order by turn,
    then role and text; null numbers come first and repeated rows are kept. A
    null text or role is empty. ``valid`` tells whether the machine accepts
    the order of roles, ending at an assistant's turn or not; conversations it
    rejects, or with unknown roles, are formatted all the same. ``segments``
    has (text, loss); ``formatted`` is their text in one string. Rows without
    a conv_id form one conversation. Other columns are not looked at.
    """
    allowed = [F.lit(f"{before}>{role}") for role, (befores, _) in roles.items() for before in befores]
    learned = [F.lit(role) for role, (_, loss) in roles.items() if loss]
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), role, text))).alias("turns"))
    machine = F.aggregate(
        "turns", F.struct(F.lit("").alias("state"), F.lit(True).alias("valid")),
        lambda s, t: F.struct(t["role"].alias("state"), (s["valid"] & F.concat(s["state"], F.lit(">"), t["role"]).isin(
            *allowed)).alias("valid")),
    )

    def parts(t: Column) -> Column:
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\n"))
        return F.array(
            _segment(F.concat(F.lit(OPEN), name, F.lit(NAMED)), F.lit(False)),
            _segment(escape(t["text"]), t["role"].isin(*learned)),
            _segment(F.lit(CLOSE), F.lit(False)),
        )

    return chats.select(
        "conv_id", machine["valid"].alias("valid"), F.flatten(F.transform("turns", parts)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")

    def turn(piece: Column) -> Column:
        end = F.instr(piece, NAMED)
        name = F.substring(piece, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)
        return F.struct(
            unescape(F.replace(name, F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(F.substring(piece, end + len(NAMED), F.length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: the number of turns, a SHA-256 of role, line feed, text
    and line feed of each turn, the length and SHA-256 of all text that counts
    towards the loss, and the length of the formatted text.
    """
    chats = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return chats.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
