"""Formatting conversations as training windows within a token budget, with built-in operators only.

Prefix sums of the turns' tokens assign each turn to a window by arithmetic alone, so no step walks through
a conversation or holds one whole, however long it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    left,
    lit,
    md5,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillsight.functions.arithmetic import zero_if_null
from tillsight.llm.chat_template import (
    CLOSE,
    escape_text,
    render_turn_header,
    parse_turns,
    extract_span_text,
)
from tillsight.llm.corpus import empty_if_null
from tillsight.plans.joins import join_summary
from tillsight.plans.lineage import materialize
from tillsight.plans.slices import with_exclusive_prefix_sum

# The three markers and the role.
_TOKENS_PER_TURN = 4
_FIRST_SPAN = 1


def estimate_token_count(text: Column) -> Column:
    """An estimate of a text's tokens: its runs of letters, and all other characters but white space."""
    return regexp_count(text, lit(r"\p{L}+|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window holds the conversation's opening system turn, if it has one, then up to ``history`` tokens of
    turns that an earlier window has had, then new turns. Returned are ``conv_id``, a rising ``window`` number,
    the formatted ``text``, ``n_tokens``, the number of leading ``repeated_turns``, and ``loss_spans`` over the
    texts of the new assistant turns, so that each of those is a target exactly once.

    ``tokens`` gives a row's tokens, by default its ``pretoken_count``. No turn is cut or dropped, so ``n_tokens``
    exceeds the budget if the system turn and one other do. A null role or text is empty, null ids form one
    conversation, null turn numbers come last, and ties go by role and text. A repeated row is a repeated turn.
    Other columns are ignored, and no rows give no rows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 to less than the budget")
    placed = materialize(
        _assign_spans(_with_prefix_sums(turns, tokens), budget, history)
    )
    later_spans = (
        placed.filter(col("span") > _FIRST_SPAN)
        .groupBy("conversation", "span")
        .agg(
            F.min("start").alias("span_start"),
            greatest(F.min("start") - history, F.max(col("end") - col("room"))).alias(
                "history_start"
            ),
        )
    )
    unplaced = placed.drop("span")
    systems = join_summary(unplaced.filter("is_system"), later_spans, "conversation")
    repeats = [
        systems,
        _get_history_turns(unplaced.filter(~col("is_system")), later_spans, history),
    ]
    columns = ("conversation", "span", "start", "tokens", "role", "text")
    members = placed.select(*columns, lit(False).alias("repeated"))
    for repeated in repeats:
        members = members.union(repeated.select(*columns, lit(True)))
    return _render_turns(members)


def _with_prefix_sums(turns: DataFrame, tokens: Column | None) -> DataFrame:
    """Each turn with its ``tokens`` and, as ``start``, those of the turns before it."""
    counted = (
        estimate_token_count(empty_if_null("text"))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    distinct = turns.groupBy(
        struct("conv_id").alias("conversation"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
        (counted.cast("long") + _TOKENS_PER_TURN).alias("tokens"),
    ).agg(count("*").alias("copies"))
    # A text takes part in the order through a prefix and a digest, since positions may be broadcast.
    order = (
        col("turn").isNull(),
        "turn",
        "role",
        left("text", lit(64)),
        md5("text"),
        "tokens",
    )
    weighted = distinct.withColumns(
        {"position": struct(*order), "weight": col("tokens") * col("copies")}
    )
    summed = with_exclusive_prefix_sum(
        materialize(weighted), "conversation", "position", "weight", "before"
    )
    starts = sequence("before", col("before") + col("weight") - 1, "tokens")
    return materialize(
        summed.select(
            "conversation", "role", "text", "tokens", explode(starts).alias("start")
        )
    )


def _assign_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Number the ``span`` of new turns to which each belongs, with ``start`` counted from the system turn's end.

    Frame ``k`` covers the ``room`` tokens from ``k * stride``, so consecutive frames overlap by the history.
    A turn belongs to the first frame that reaches its end. If it starts before that frame, it goes alone.
    """
    marked = turns.withColumn(
        "is_system", (col("start") == 0) & (col("role") == "system")
    )
    systems = marked.filter("is_system").select(
        "conversation", col("tokens").alias("reserved")
    )
    start = col("start") - zero_if_null("reserved")
    room = greatest(budget - zero_if_null("reserved"), lit(1))
    end = start + col("tokens")
    stride = room - least(lit(history), floor(room / 2))
    frame = greatest(ceil((end - room) / stride), lit(0))
    fits = col("is_system") | (start >= frame * stride)
    return marked.join(systems, "conversation", "left").withColumns(
        {"span": 2 * frame + fits.cast("int"), "start": start, "end": end, "room": room}
    )


def _get_history_turns(turns: DataFrame, spans: DataFrame, history: int) -> DataFrame:
    """Pair each span with the turns just before it, which start in its own stretch of tokens or the one before."""
    own = floor(col("span_start") / max(history, 1))
    reaching = spans.withColumn("stretch", explode(array(own - 1, own)))
    short = turns.filter(col("tokens") <= history).withColumn(
        "stretch", floor(col("start") / max(history, 1))
    )
    within = (col("start") >= col("history_start")) & (col("end") <= col("span_start"))
    return short.join(reaching, ["conversation", "stretch"]).filter(within)


def _render_turns(members: DataFrame) -> DataFrame:
    turn = concat(render_turn_header(col("role")), "body", lit(CLOSE))
    through_turn = F.sum(F.length("turn")).over(
        Window.partitionBy("conversation", "span").orderBy("start")
    )
    length = F.length("body").cast("long")
    body_span = struct(
        (through_turn - len(CLOSE) - length).alias("start"), length.alias("length")
    )
    return (
        members.withColumn("body", escape_text(col("text")))
        .withColumn("turn", turn)
        .withColumn(
            "target", when((col("role") == "assistant") & ~col("repeated"), body_span)
        )
        .groupBy("conversation", col("span").alias("window"))
        .agg(
            array_join(
                sort_array(collect_list(struct("start", "turn")))["turn"], ""
            ).alias("text"),
            F.sum("tokens").alias("n_tokens"),
            count_if("repeated").alias("repeated_turns"),
            sort_array(collect_list("target")).alias("loss_spans"),
        )
        .select(
            "conversation.conv_id",
            "window",
            "text",
            "n_tokens",
            "repeated_turns",
            "loss_spans",
        )
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Read each conversation back from its windows, to check that formatting lost and doubled nothing.

    Returns ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn), the ``loss_chars`` and
    ``loss_sha256`` of the text under the mask, and ``formatted_chars``. SHA-256 cannot be taken in parts, so
    here, unlike in formatting, a conversation's text must fit in one row.
    """
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, place: place >= col("repeated_turns")
    )
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    targets = extract_span_text(col("text"), col("loss_spans"))
    read = sort_array(
        collect_list(struct("window", lines.alias("lines"), targets.alias("targets")))
    )
    turns = flatten("read.lines")
    loss = array_join("read.targets", "")
    return (
        windows.groupBy("conv_id")
        .agg(read.alias("read"), F.sum(F.length("text")).alias("formatted_chars"))
        .select(
            "conv_id",
            size(turns).cast("long").alias("n_turns"),
            sha2(array_join(turns, ""), 256).alias("turns_sha256"),
            F.length(loss).cast("long").alias("loss_chars"),
            sha2(loss, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
