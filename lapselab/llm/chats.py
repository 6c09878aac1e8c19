"""Bring conversations of any known layout into one chat format with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record type and the SQL expression that turns a record ``r`` of it into turns."""

    fields: str
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


# The layouts that chat and instruction corpora commonly come in.
LAYOUTS = {
    "turn": Layout("role string, text string", f"array({_turn('r.role', 'r.text')})"),
    "messages": Layout(
        "messages array<struct<role:string,content:string>>",
        f"transform(r.messages, m -> {_turn('m.role', 'm.content')})",
    ),
    "from_value": Layout(
        "conversations array<struct<`from`:string,value:string>>",
        f"""transform(r.conversations, m -> {_turn(
            "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END", "m.value"
        )})""",
    ),
    "prompt_response": Layout(
        "prompt string, response string",
        f"""array({_turn("'user'", "r.prompt")}, {_turn("'assistant'", "r.response")})""",
    ),
    "instruction": Layout(
        "instruction string, output string",
        f"""array({_turn("'user'", "r.instruction")}, {_turn("'assistant'", "r.output")})""",
    ),
    "instruction_input": Layout(
        "instruction string, input string, output string",
        f"""array({_turn("'user'", "concat_ws('  ', r.instruction, nullif(r.input, ''))")}, {_turn(
            "'assistant'", "r.output"
        )})""",
    ),
}


def field_names(kind: DataType) -> set[str]:
    """All field names of a type, at any depth."""
    if isinstance(kind, StructType):
        return {f.name for f in kind.fields}.union(*(field_names(f.dataType) for f in kind.fields))
    return field_names(kind.elementType) if isinstance(kind, ArrayType) else set()


def field_paths(kind: DataType, used: set[str]) -> str:
    """The nested field names of a type that are ``used``, sorted, without the types of single values."""
    if isinstance(kind, StructType):
        fields = sorted((f.name, field_paths(f.dataType, used)) for f in kind.fields if f.name in used)
        return "{" + ",".join(f"{name}:{inner}" for name, inner in fields) + ">"
    if isinstance(kind, ArrayType):
        return "[" + field_paths(kind.elementType, used) + ">"
    return ""


def json_field_paths(record: F.Column, used: set[str]) -> F.Column:
    """The same text as ``field_paths`` for a JSON record, null where it is not valid JSON.

    Only at the top are other names than those ``used`` left out.
    """
    given = F.to_json(F.from_json(record, ", ".join(f"`{name}` variant" for name in sorted(used))))
    shape = F.when(F.try_parse_json(record).isNotNull(), F.schema_of_variant(F.try_parse_json(given)))
    for found, put in (
        (r"OBJECT<", "{"),
        (r"ARRAY<", "["),
        (r"(?<=^|\[|: )[A-Z]+(\(\d+,\d+\))?(?=[,>]|$)", ""),
        (r": ", ":"),
        (r", ", ","),
    ):
        shape = F.regexp_replace(shape, found, put)
    return shape


def canonical_turns(records: DataFrame, record: str) -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to every record.

    The nested field paths of a record are hashed, and the hash selects its layout.  A
    struct column has one layout for all rows; a string column holds JSON of any mixture of
    layouts.  Field order does not matter, nor do further fields beside those of a layout; in
    JSON only beside those at the top.  An empty list of turns fits.  A record of no known layout, broken JSON or a
    null record gets null in both columns.
    """
    kinds = {name: StructType.fromDDL(x.fields) for name, x in LAYOUTS.items()}
    kind = records.schema[record].dataType
    is_json = not isinstance(kind, StructType)
    used, top = set().union(*map(field_names, kinds.values())), {name for x in kinds.values() for name in x.names}
    paths = json_field_paths(F.col(record), top) if is_json else F.lit(field_paths(kind, used))
    out = records.withColumn("_shape", F.when(F.col(record).isNotNull(), F.xxhash64(paths)))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for name, x in LAYOUTS.items():
        full = field_paths(kinds[name], used)
        if not is_json and full != field_paths(kind, used):
            continue
        fits = F.col("_shape").isin([F.xxhash64(F.lit(path)) for path in {full, re.sub(r"\[\{.*?>", "[", full)}])
        value = f"from_json(`{record}`, '{x.fields}')" if is_json else f"`{record}`"
        layout = F.when(fits, name).otherwise(layout)
        turns = F.when(fits, F.expr(re.sub(r"\br\.", lambda _: f"{value}.", x.turns)).cast(TURNS)).otherwise(turns)
    return out.select("*", layout.alias("layout"), turns.alias("turns")).drop("_shape")


START, END = "<|im_start|>", "<|im_end|>"


def escape(text: F.Column) -> F.Column:
    """Put a backslash into every ``<|``, after those that stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(turns: F.Column) -> F.Column:
    """Pieces of the formatted conversation, each with its place in the loss mask.

    A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings inside roles and
    texts are escaped, a line break inside a role as ``<|br|>``.  The loss mask covers the
    texts of assistant turns.  Null roles and texts count as empty.
    """

    def pieces(turn: F.Column) -> F.Column:
        role = F.replace(escape(F.coalesce(turn["role"], F.lit(""))), F.lit("\n"), F.lit("<|br|>"))
        text = escape(F.coalesce(turn["text"], F.lit("")))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(text.alias("text"), F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    return F.flatten(F.transform(turns, pieces))


def read_back(formatted: F.Column) -> F.Column:
    """The turns of a formatted conversation, as they were before formatting."""

    def turn(part: F.Column) -> F.Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit("<|br|>"), F.lit("\n"))
        text = F.substring(part, F.instr(part, "\n") + 1, F.length(part))
        text = F.substring(text, F.lit(1), F.length(text) - len(END) - 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.filter(F.split(formatted, re.escape(START)), lambda p: p != "")
    return F.transform(parts, turn)


def format_conversations(rows: DataFrame, conversation: str, order: str, record: str) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``pieces`` that carry the loss mask, and ``unread``.

    A conversation may be spread over several records, which follow each other by
    ``order`` (null first), equal ones by their content.  Records of unknown layout add no
    turn; ``unread`` counts them.  All records without a conversation id form one conversation.
    """
    turns = canonical_turns(rows.select(conversation, order, record), record)
    joined = (
        turns.groupBy(conversation)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "turns"))).alias("records"))
        .select(
            conversation,
            F.flatten(F.expr("filter(records.turns, t -> t IS NOT NULL)")).alias("turns"),
            F.size(F.expr("filter(records.turns, t -> t IS NULL)")).alias("unread"),
        )
    )
    pieces = joined.select(conversation, render(F.col("turns")).alias("pieces"), "unread")
    return pieces.select(conversation, F.array_join("pieces.text", "").alias("formatted"), "pieces", "unread")


def format_digests(formatted: DataFrame, conversation: str) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the output."""
    turns = formatted.withColumn("_turns", read_back(F.col("formatted")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return turns.select(
        conversation,
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
