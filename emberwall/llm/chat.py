"""Chat formatting: heterogeneous conversation records to marked-up training text with a loss mask."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from emberwall.llm.columns import bound


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    `paths` are the nested field paths that identify the layout. A layout either
    lists its turns in an array field (`array`, with the fields that hold role and
    text), or names them one by one in `turns` as (role, text paths): a role is a
    literal, or a path when it starts with "$."; texts are joined by a blank line.
    """
    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    array: tuple[str, str, str] | None = None


LAYOUTS = (
    Layout("turn", ("$.role", "$.text"), turns=(("$.role", ("$.text",)),)),
    Layout("messages", ("$.messages", "$.messages[0].role", "$.messages[0].content"), array=("$.messages", "role", "content")),
    Layout("conversations", ("$.conversations", "$.conversations[0].from", "$.conversations[0].value"),
           array=("$.conversations", "from", "value")),
    Layout("instruction", ("$.instruction", "$.output"), turns=(("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout("instruction with input", ("$.instruction", "$.input", "$.output"),
           turns=(("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout("prompt and response", ("$.prompt", "$.response"), turns=(("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout("prompt and completion", ("$.prompt", "$.completion"), turns=(("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
)

#: Other names of the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Characters from which on a JSON string is too long for Spark's parser.
UNREAD = 20_000_000

START, MIDDLE, END = "<|turn_start|>", "<|turn_text|>", "<|turn_end|>"


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the nested field paths that a record (a variant) has, among all that any layout names."""
    known = sorted({path for layout in layouts for path in layout.paths})
    return F.xxhash64(F.concat_ws(",", *[F.when(F.try_variant_get(record, path, "variant").isNotNull(), F.lit(path)) for path in known]))


def _has(kind: DataType, path: str) -> bool:
    """Whether a struct type has a nested field path."""
    for name in path.removeprefix("$.").split("."):
        if not isinstance(kind, StructType) or name.removesuffix("[0]") not in kind.names:
            return False
        kind = kind[name.removesuffix("[0]")].dataType
        if name.endswith("[0]"):
            if not isinstance(kind, ArrayType):
                return False
            kind = kind.elementType
    return True


def _struct_get(record: Column, path: str, kind: str) -> Column:
    """The field of a struct column, as try_variant_get reads it from a variant."""
    for name in path.removeprefix("$.").split("."):
        record = record.getField(name)
    return record.cast("string") if kind == "string" else record


def _turns(record: Column, layout: Layout, get: Callable[[Column, str, str], Column]) -> Column:
    said = lambda x, path: F.coalesce(get(x, path, "string"), F.lit(""))
    if layout.array:
        path, role, text = layout.array
        return F.transform(get(record, path, "array<variant>"), lambda x: F.struct(said(x, f"$.{role}").alias("role"), said(x, f"$.{text}").alias("text")))
    return F.array(*[F.struct((said(record, role) if role.startswith("$.") else F.lit(role)).alias("role"),
                              _joined([said(record, t) for t in texts]).alias("text")) for role, texts in layout.turns])


def _joined(texts: list[Column]) -> Column:
    return texts[0] if len(texts) == 1 else F.concat_ws("\n\n", *[F.nullif(t, F.lit("")) for t in texts])


def canonical_turns(df: DataFrame, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add `layout` and `turns` (array of role and text) read from a JSON record or a struct.

    The record's schema fingerprint selects the mapping. Extra fields don't change
    it. Null texts become empty. A record of unknown layout, or one that isn't
    JSON, keeps its row with a null layout and no turns. JSON that is too long to
    parse is an error; structs are read as they are, whatever their length.
    """
    kind = df.schema[record].dataType
    if isinstance(kind, StructType):
        known = sorted({path for layout in layouts for path in layout.paths if _has(kind, path)})
        marked = df.withColumns({"record_variant": F.col(record), "record_print": F.when(F.col(record).isNotNull(), F.xxhash64(F.lit(",".join(known))))})
        layouts, get = tuple(layout for layout in layouts if sorted(layout.paths) == known), _struct_get
    else:
        unread = F.when(F.length(record) >= UNREAD, F.raise_error(F.lit("a chat record is too long to be parsed as JSON; give it as a struct")))
        marked = df.withColumn("record_variant", F.coalesce(F.try_parse_json(F.col(record)), unread))
        marked, get = marked.withColumn("record_print", fingerprint(F.col("record_variant"), layouts)), F.try_variant_get
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        match = F.col("record_print") == F.xxhash64(F.lit(",".join(sorted(layout.paths))))
        name = F.when(match, F.lit(layout.name)).otherwise(name)
        turns = F.when(match, _turns(F.col("record_variant"), layout, get)).otherwise(turns)
    same = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    turns = F.transform(turns, lambda t: F.struct(F.coalesce(F.try_element_at(same, F.lower(t["role"])), t["role"]).alias("role"),
                                                  t["text"].alias("text")))
    return marked.withColumns({"layout": name, "turns": F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))}
                              ).drop("record_variant", "record_print")


def escape(text: Column) -> Column:
    """Break control strings inside a text: no "<|" is left, and unescape() gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(df: DataFrame, conversation: str, order: str, record: str,
                         layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per conversation: its id, `formatted` text and `loss` spans.

    A conversation may be one record or many; records go by `order`, equal ones by
    their content, and repeated rows are all kept. Every turn becomes
    START role MIDDLE text END. `loss` holds start and length, in characters of the
    formatted text, of what the assistant says. A conversation whose records hold
    no turns has an empty text.
    """
    turns = (canonical_turns(df.select(F.col(conversation).alias("conversation"), F.col(order).alias("place"), F.col(record).alias("record")),
                             "record", layouts)
             .select("conversation", "place", "record", F.posexplode_outer("turns").alias("part", "turn")))
    head = F.concat(F.lit(START), escape(F.col("turn.role")), F.lit(MIDDLE))
    body = escape(F.col("turn.text"))
    pieces = turns.select("conversation", "place", "record", "part", F.col("turn.role").alias("role"), F.length(head).alias("head"),
                          F.length(body).alias("body"), F.coalesce(F.concat(head, body, F.lit(END)), F.lit("")).alias("piece"))
    ordered = Window.partitionBy("conversation").orderBy("place", "record", "part")
    placed = pieces.withColumns({
        "number": F.row_number().over(ordered),
        "until": F.sum(F.length("piece").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))})
    span = F.when(F.col("role") == "assistant", F.struct((F.col("until") - F.length("piece") + F.col("head")).alias("start"),
                                                         F.col("body").cast("long").alias("length")))
    grouped = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("number", "piece", span.alias("span")))).alias("all"))
    return grouped.select(F.col("conversation").alias(conversation), F.array_join(F.col("all.piece"), "").alias("formatted"),
                          F.filter(F.col("all.span"), lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role and text, unescaped) that a formatted text holds."""
    pieces = F.filter(F.split(formatted, r"<\|turn_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: bound(F.split(p, r"<\|turn_text\|>"), lambda x: F.struct(
        unescape(F.substring(x[0], F.lit(len(START) + 1), F.length(x[0]))).alias("role"), unescape(x[1]).alias("text"))))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
