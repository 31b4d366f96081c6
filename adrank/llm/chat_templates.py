"""Chat formatting by a compiled, sandboxed template language.

Templates know ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}`` with
``elif`` and ``else``, and ``{% generation %}``, which marks what a model
learns to say. Expressions are literals, names, fields (``message.role``),
``+``, comparisons, ``and``, ``or``, ``not`` and filters (``text | escape``);
nothing else can be reached. A template is parsed once into a tree, constant
parts are folded, and each node becomes a Python closure.

``escape`` keeps control strings inside texts apart from those of the template,
and can be undone. Turns are formatted in the order of turn, null first; equal
turns are ordered by role and text. Null roles and texts count as empty. A
formatted conversation is one value, so it must fit into a task's memory;
others of its partition are not held with it.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CHATML = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: A rendered template: pieces of text, each with whether the model learns it.
Pieces = list[tuple[str, bool]]
Part = Callable[[dict, Pieces, bool], None]


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    return escape(text).replace("\n", "\\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS = {"escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}
COMPARISONS = {ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class Constant:
    """A closure whose value is known when the template is compiled."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


def folded(make: Callable, *inputs: Callable) -> Callable:
    """``make`` applied to the inputs' values: at once if all are constant."""
    if all(isinstance(i, Constant) for i in inputs):
        return Constant(make(*[i.value for i in inputs]))
    return lambda names: make(*[i(names) for i in inputs])


def expression(node: ast.expr) -> Callable[[dict], object]:
    """The closure of an expression; raises on anything outside the language."""
    match node:
        case ast.Constant(value=str() | int() | bool() | None):
            return Constant(node.value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=owner, attr=field) | ast.Subscript(value=owner, slice=ast.Constant(value=str() as field)):
            return folded(lambda fields: fields[field], expression(owner))
        case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return folded(FILTERS[name], expression(value))
        case ast.BinOp(left=a, op=ast.Add(), right=b):
            return folded(lambda x, y: x + y, expression(a), expression(b))
        case ast.UnaryOp(op=ast.Not(), operand=a):
            return folded(lambda x: not x, expression(a))
        case ast.BoolOp(op=op, values=values):
            return folded(lambda *xs: all(xs) if isinstance(op, ast.And) else any(xs), *map(expression, values))
        case ast.Compare(left=a, ops=[op], comparators=[b]) if type(op) in COMPARISONS:
            return folded(COMPARISONS[type(op)], expression(a), expression(b))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def parsed(source: str) -> Callable[[dict], object]:
    return expression(ast.parse(source.strip(), mode="eval").body)


def chosen(branches: list[tuple[Callable, Part]]) -> Part:
    """The first branch whose condition holds; branches that never can are left out."""
    live = [(c, part) for c, part in branches if not isinstance(c, Constant) or c.value]

    def run(names: dict, out: Pieces, learn: bool) -> None:
        for condition, part in live:
            if condition(names):
                return part(names, out, learn)

    return run


def looped(name: str, items: Callable, body: Part) -> Part:
    def run(names: dict, out: Pieces, learn: bool) -> None:
        for item in items(names):
            body(names | {name: item}, out, learn)

    return run


def printed(value: Callable) -> Part:
    return lambda names, out, learn: out.append((str(value(names)), learn))


def block(tokens: list[str], ends: tuple[str, ...]) -> tuple[Part, str]:
    """The closure of all up to one of the tags ``ends``, and that tag."""
    parts: list[Part | str] = []

    def add(text: str) -> None:
        if parts and isinstance(parts[-1], str):
            parts[-1] += text
        else:
            parts.append(text)

    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            value = parsed(token[2:-2])
            add(str(value.value)) if isinstance(value, Constant) else parts.append(printed(value))
        elif not token.startswith("{%"):
            add(token)
        else:
            tag, _, rest = token[2:-2].strip().partition(" ")
            if tag in ends:
                break
            if tag == "for":
                name, items = re.fullmatch(r"\s*(\w+) in (.+)", rest).groups()
                parts.append(looped(name, parsed(items), block(tokens, ("endfor",))[0]))
            elif tag == "generation":
                body = block(tokens, ("endgeneration",))[0]
                parts.append(lambda names, out, learn, body=body: body(names, out, True))
            elif tag == "if":
                branches, condition = [], parsed(rest)
                while True:
                    body, end = block(tokens, ("elif", "else", "endif"))
                    branches.append((condition, body))
                    if end.startswith("endif"):
                        break
                    condition = parsed(end[4:]) if end.startswith("elif") else Constant(True)
                parts.append(chosen(branches))
            else:
                raise ValueError(f"unknown or misplaced tag: {token}")
    else:
        token = "{% %}"
        if ends:
            raise ValueError(f"the template ends before {ends[-1]}")
    steps = [printed(Constant(p)) if isinstance(p, str) else p for p in parts if p != ""]

    def run(names: dict, out: Pieces, learn: bool) -> None:
        for step in steps:
            step(names, out, learn)

    return run, token[2:-2].strip()


def compiled(template: str) -> Callable[[list[dict]], Pieces]:
    """A function from messages (role, text) to the pieces of the formatted conversation."""
    run, _ = block([t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL) if t], ())

    def render(messages: list[dict]) -> Pieces:
        out: Pieces = []
        run({"messages": messages}, out, False)
        return out

    return render


FORMATTED = "conv_id long, formatted string, learned array<struct<start:int,end:int>>"


def formatted(conversations: DataFrame, template: str = CHATML) -> DataFrame:
    """Per conversation its formatted text, and the spans in code points that the model learns."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, current, messages = compiled(template), None, []

        def row() -> dict:
            at, spans, texts = 0, [], []
            for text, learn in pieces_of(messages):
                if learn:
                    spans.append({"start": at, "end": at + len(text)})
                at += len(text)
                texts.append(text)
            return {"conv_id": current, "formatted": "".join(texts), "learned": spans}

        def packed(rows: list[dict]) -> pa.RecordBatch:
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", span)]))

        for batch in batches:
            rows = []
            for conv, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if messages and conv != current:
                    rows.append(row())
                    messages = []
                current = conv
                messages.append({"role": role or "", "text": text or ""})
            yield packed(rows)
        if messages:
            yield packed([row()])

    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(render, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the learned text, taken from formatted conversations alone."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv in batch.to_pylist():
                text = conv["formatted"]
                turns = [f"{unescape(role)}\n{unescape(said)}\n" for role, said in TURN.findall(text)]
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in conv["learned"])
                sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
                rows.append((conv["conv_id"], len(turns), sha("".join(turns)), len(learned), sha(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
