"""Format conversations for training, and read them back, with built-in expressions only.

Adjacent turns of one role are merged into a block::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Every control string starts with ``<|``. Inside a role or text, ``<|`` becomes ``<\\|``, and a run
of backslashes in that place grows by one. So no text can forge a turn, all other text stays as it
is, and both the escaping and the merging can be undone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.expressions import bind, empty_if_null
from shelfstream.operators.ordered import Scan, Timeline, apply_scans
from shelfstream.operators.skew import summary_join
from shelfstream.workspace import materialize, materialize_measured

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_ROLE_NEWLINE_ESCAPE = "<|nl|>"

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_PREFIX_CHARS = 64
_BLOCKS_TYPE = "array<struct<role:string,texts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,length:int>>"


def escape(text: Column) -> Column:
    """The text in a form that holds no control string."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    learned_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """One training text per conversation, from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``part``, ``formatted``, ``n_blocks``, ``loss_spans`` and ``open_role``.
    A span is the ``start`` (from 0) and ``length`` in code points of a text of ``learned_roles``.

    ``part`` is null for a whole conversation. One of more than ``part_turns`` rows is never
    gathered in one task: it comes as parts of at most that many rows, whose texts, joined in the
    order of ``part``, are the undivided text. That also holds if its turn numbers are all equal or
    missing. A block may span parts: it counts in the one that opens it, and those that continue it
    have its role as ``open_role``, which is null otherwise.

    Turns are ordered by ``turn``, null last, then by role and text. Repeated rows all stay. A null
    role or text is empty, and rows without a ``conv_id`` form one conversation. Texts of any
    length are kept whole. Other columns are left out.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    in_order = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "copies")))
    repeated = F.transform(in_order, lambda turn: F.array_repeat(turn, turn["copies"]))
    rows, divided = _assign_parts(rows, part_turns)
    gathered = rows.groupBy("conversation", "part").agg(
        F.flatten(repeated).alias("turns")
    )
    if divided:
        gathered = summary_join(
            gathered, _find_open_blocks(rows), ["conversation", "part"], "left"
        )
    else:
        gathered = gathered.selectExpr(
            "*", "string(NULL) AS open_role", "false AS stays_open"
        )
    blocks = F.aggregate("turns", F.array().cast(_BLOCKS_TYPE), _merge_turn)
    open_ends = F.col("open_role").isNotNull(), F.expr("stays_open IS TRUE")
    rendered = bind(blocks, lambda blocks: _render(blocks, learned_roles, *open_ends))
    columns = ["conversation.conv_id", "part", "output.*", "open_role"]
    return gathered.withColumn("output", rendered).select(*columns)


def parse_turns(
    formatted: Column | str, open_role: Column | str | None = None
) -> Column:
    """The ``role`` and ``text`` of every turn that went into a formatted text.

    A part that begins inside a block needs its ``open_role``, and is an error without it.
    """

    def turns_of(block: Column) -> Column:
        head_and_body = F.split(F.substr(block, F.lit(len(START) + 1)), "\n", 2)
        role = unescape(
            F.replace(head_and_body[0], F.lit(_ROLE_NEWLINE_ESCAPE), F.lit("\n"))
        )
        texts = F.transform(_split_on_literal(head_and_body[1], SEPARATOR), unescape)
        return bind(
            role,
            lambda role: F.transform(texts, lambda text: _struct(role=role, text=text)),
        )

    unknown = F.raise_error(
        "A part that begins inside a block needs its open_role."
    ).cast("string")
    heading = _role_header(
        unknown if open_role is None else F.coalesce(open_role, unknown)
    )
    reopened = F.concat(heading, F.substr(formatted, F.lit(len(SEPARATOR) + 1)))
    headed = F.coalesce(
        F.when(F.startswith(formatted, F.lit(SEPARATOR)), reopened), formatted
    )
    blocks = F.filter(_split_on_literal(headed, END), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """The texts under the loss mask, unescaped and in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _assign_parts(rows: DataFrame, part_turns: int) -> tuple[DataFrame, bool]:
    """The turns with their ``part`` and the ``copies`` that each stands for, and if any has a part.

    Ranges of turn numbers divide a long conversation without a shuffle. Only one that is
    *crowded*, with missing numbers or too many rows in a range, has its turns counted off.
    """
    turn_range = F.floor(F.col("turn") / part_turns)
    crowded = F.bool_or(F.col("range").isNull() | (F.col("count") > part_turns))
    long, measured = materialize_measured(
        rows.groupBy("conversation", turn_range.alias("range"))
        .count()
        .groupBy("conversation")
        .agg(F.sum("count").alias("n_turns"), crowded.alias("crowded"))
        .filter(F.col("n_turns") > part_turns),
        crowded=F.count_if("crowded"),
    )
    rows = rows.withColumns({"part": F.lit(None).cast("long"), "copies": F.lit(1)})
    if not measured["rows"]:
        return rows, False
    marked = summary_join(rows, long, ["conversation"], "left")
    by_range = marked.withColumn("part", F.when(~F.col("crowded"), turn_range))
    if not measured["crowded"]:
        return by_range, True
    by_count = _assign_parts_by_position(marked.filter("crowded"), part_turns)
    others = by_range.filter("crowded IS NOT TRUE")
    return others.unionByName(by_count, allowMissingColumns=True), True


def _assign_parts_by_position(rows: DataFrame, part_turns: int) -> DataFrame:
    """Deal turns to parts by their place in the conversation; equal rows travel as one."""
    distinct = materialize(rows.groupBy("conversation", *_TURN_ORDER).count())
    # Tasks divide a conversation by the texts' openings, and each orders by the whole texts.
    distinct = distinct.withColumn("opening", F.left("text", F.lit(_PREFIX_CHARS)))
    timeline = Timeline(
        distinct, ["conversation"], [*_TURN_ORDER[:-1], "opening"], ties=["text"]
    )
    counted = timeline.scan(distinct, end=Scan(F.col("count"), F.sum, inclusive=True))
    start = F.expr("`end` - `count`")
    end = F.col("end")
    part_start = F.col("part") * part_turns
    parts = F.sequence(F.floor(start / part_turns), F.floor((end - 1) / part_turns))
    copies = F.least(end, part_start + part_turns) - F.greatest(start, part_start)
    return counted.withColumn("part", F.explode(parts)).withColumn(
        "copies", copies.cast("int")
    )


def _find_open_blocks(rows: DataFrame) -> DataFrame:
    """The parts that continue a block of ``open_role``, or whose last block ``stays_open``."""
    place = F.struct(*_TURN_ORDER[:-1])
    ends = materialize(
        rows.filter("part IS NOT NULL")
        .groupBy("conversation", "part")
        .agg(
            F.min(place)["role"].alias("first_role"),
            F.max(place)["role"].alias("last_role"),
        )
    )
    before = Scan(F.col("last_role"))
    after = Scan(F.col("first_role"), ahead=True)
    return (
        apply_scans(
            ends, ["conversation"], ["part"], role_before=before, role_after=after
        )
        .selectExpr(
            "conversation",
            "part",
            "IF(role_before = first_role, first_role, NULL) AS open_role",
            "role_after = last_role AS stays_open",
        )
        .filter("open_role IS NOT NULL OR stays_open")
    )


def _merge_turn(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if that has its role, and open a new block otherwise."""
    last = F.get(blocks, F.size(blocks) - 1)
    text = F.array(escape(turn["text"]))
    continued = _struct(role=turn["role"], texts=F.concat(last["texts"], text))
    return F.when(
        last["role"] == turn["role"],
        F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(continued)),
    ).otherwise(F.concat(blocks, F.array(_struct(role=turn["role"], texts=text))))


def _role_header(role: Column) -> Column:
    in_one_line = F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_NEWLINE_ESCAPE))
    return F.concat(F.lit(START), in_one_line, F.lit("\n"))


def _render(
    blocks: Column,
    learned_roles: Sequence[str],
    begins_open: Column,
    stays_open: Column,
) -> Column:
    def framed_texts(block: Column, place: Column) -> Column:
        opening = F.when(begins_open & (place == 0), SEPARATOR).otherwise(
            _role_header(block["role"])
        )
        closing = F.when(stays_open & (place == F.size(blocks) - 1), "").otherwise(END)
        return F.transform(
            block["texts"],
            lambda text, n: _struct(
                before=F.when(n == 0, opening).otherwise(SEPARATOR),
                text=text,
                after=F.when(n == F.size(block["texts"]) - 1, closing).otherwise(""),
                learned=block["role"].isin(list(learned_roles)),
            ),
        )

    def output(framed: Column) -> Column:
        pieces = F.transform(
            framed, lambda it: F.concat(it["before"], it["text"], it["after"])
        )
        return _struct(
            formatted=F.array_join(pieces, ""),
            n_blocks=F.size(blocks) - begins_open.cast("long"),
            loss_spans=_loss_spans(framed),
        )

    return bind(F.flatten(F.transform(blocks, framed_texts)), output)


def _loss_spans(framed: Column) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far["end"] + F.length(turn["before"])
        length = F.length(turn["text"])
        extended = F.concat(
            so_far["spans"], F.array(_struct(start=start, length=length))
        )
        return _struct(
            end=start + length + F.length(turn["after"]),
            spans=F.when(turn["learned"], extended).otherwise(so_far["spans"]),
        )

    nothing = _struct(end=F.lit(0), spans=F.array().cast(_SPANS_TYPE))
    return F.aggregate(framed, nothing, advance)["spans"]


def _split_on_literal(text: Column | str, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E")


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
