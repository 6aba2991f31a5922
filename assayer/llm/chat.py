"""Format conversations with a chat template and find out which text a model should learn.

The template is a black box: a function from turns to text. It is run on growing prefixes
of a conversation, and what one more turn adds to the output is that turn's span. If the
earlier output changes instead, the template rewrites history and spans have no meaning.
A prefix starts at the first turn, so each turn costs as much as all before it, unless the
template is declared to format every turn by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from assayer.llm.texts import slices, small_batches

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
LEARNED_ROLE = "assistant"
#: Turns rendered together by a turn-local template before the prefix starts anew from the last.
PREFIX_TURNS = 8

_CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])|\\")
_ESCAPES = {"<": "\\l", "[": "\\b", "\\": "\\\\"}
_UNESCAPES = {v: k for k, v in _ESCAPES.items()}


@lru_cache(maxsize=4 * PREFIX_TURNS)
def escape(text: str) -> str:
    """``text`` without anything that a template could mean as a control string.

    Successive prefixes repeat the same few texts, so the latest results are kept.
    """
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[lb\\]", lambda m: _UNESCAPES[m[0]], text)


def turn_local(template: Template) -> Template:
    """Declare that what ``template`` makes of a turn depends on no other turn."""
    template.turn_local = True
    return template


@turn_local
def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between a mark with its role and an end mark."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>" for role, text in turns)


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    found = re.findall(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


class PrefixRenderer:
    """Locates turns one after the other in the output of a template."""

    def __init__(self, template: Template):
        self.template, self.local = template, getattr(template, "turn_local", False)
        self.turns: list[Turn] = []
        self.output = ""

    def add(self, turn: Turn) -> tuple[str, int, int, bool]:
        """What ``turn`` adds, where its text lies in that, and if earlier output changed."""
        if self.local and len(self.turns) >= PREFIX_TURNS:
            self.turns = self.turns[-1:]
            self.output = self.template(self.turns)
        before, whole = self.output, self.template([*self.turns, turn])
        if not whole.startswith(before):
            self.turns, self.output = [*self.turns, turn], whole
            return "", 0, 0, True
        # what surrounds the text is what stays when the text changes
        a, b = (self.template([*self.turns, (turn[0], t)])[len(before) :] for t in "xy")
        head = len(os.path.commonprefix([a, b]))
        tail = len(os.path.commonprefix([a[::-1], b[::-1]]))
        added = whole[len(before) :]
        self.turns, self.output = [*self.turns, turn], whole
        return added, head, max(head, len(added) - tail), False


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """A row for each turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in order.

    ``added`` is what the turn adds to its conversation's output, ``text_start`` and
    ``text_end`` where its text lies in that, ``learned`` whether it belongs to the loss, and
    ``rewrites`` whether the template changed earlier output instead; such a turn adds
    nothing. A template is given all turns so far, or only the latest if it is declared
    ``turn_local``; then a conversation of any length needs little memory. NULL roles and
    texts are treated as empty. Turns with equal numbers are taken in order of role and text.
    """
    small_batches(turns.sparkSession)
    names = ["conv_id", "turn", "role", "text"]
    schema = T.StructType([
        turns.schema["conv_id"],
        T.StructField("added", T.StringType()),
        T.StructField("text_start", T.IntegerType()),
        T.StructField("text_end", T.IntegerType()),
        T.StructField("learned", T.BooleanType()),
        T.StructField("rewrites", T.BooleanType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer = object(), None
        for batch in batches:
            for piece in slices(batch):
                found = []
                for conv, role, text in zip(*(piece.column(i).to_pylist() for i in (0, 2, 3))):
                    if renderer is None or conv != current:
                        current, renderer = conv, PrefixRenderer(template)
                    added, start, end, rewrites = renderer.add((role or "", text or ""))
                    found.append((added, start, end, role == LEARNED_ROLE and not rewrites, rewrites))
                kinds = (pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))], names=schema.names
                )

    return turns.select(names).repartition("conv_id").sortWithinPartitions(*names).mapInArrow(run, schema)
