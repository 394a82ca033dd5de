"""Flatten JSON responses. Runs in Python tasks because no built-in handles arbitrary nesting."""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

STORED = "stored"
FLATTENED_SCHEMA = """
    outcome string,
    document_count bigint,
    shape array<struct<name: string, kind: string, documents: bigint>>,
    documents array<map<string, struct<kind: string, value: string>>>"""

_SHAPE_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "kind": pa.string(), "documents": pa.int64()})
)
_POLLS_PER_BATCH = 32
_NEXT_CHAR_PATTERN = re.compile(r"[ \t\n\r]*(.?)", re.DOTALL)

# Serialise this module with the task closure so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Integer(str):
    """The source text of a JSON integer."""


class _Float(str):
    """The source text of a JSON number with a fraction or exponent."""


class _Punctuation(str):
    """JSON punctuation."""


_KINDS = {
    str: "string",
    _Integer: "integer",
    _Float: "float",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


class _FlattenedResponse(NamedTuple):
    """The fields of all documents as parallel arrays; document ``i`` ends at offset ``ends[i]``."""

    outcome: str
    ends: Sequence[int] = ()
    names: Sequence[str] = ()
    kinds: Sequence[str] = ()
    texts: Sequence[str | None] = ()


def flatten_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``FLATTENED_SCHEMA`` columns to each poll, setting ``body`` to null on success."""
    for chunk in chunks:
        for offset in range(0, chunk.num_rows, _POLLS_PER_BATCH):
            polls = chunk.slice(offset, _POLLS_PER_BATCH)
            bodies = polls["body"].to_pylist()
            responses = list(map(_flatten, polls["http_status"].to_pylist(), bodies))
            rejected_bodies = [
                None if r.outcome == STORED else body
                for r, body in zip(responses, bodies)
            ]
            yield pa.record_batch(
                dict(zip(polls.column_names, polls.columns))
                | {
                    "body": pa.array(rejected_bodies, pa.string()),
                    "outcome": [response.outcome for response in responses],
                    "document_count": [len(response.ends) for response in responses],
                    "shape": pa.array(map(_count_field_kinds, responses), _SHAPE_TYPE),
                    "documents": pa.concat_arrays(
                        map(_build_documents_array, responses)
                    ),
                }
            )


def _flatten(status: int | None, body: str | None) -> _FlattenedResponse:
    if status is None or status >= 400:
        return _FlattenedResponse("http_error")
    try:
        elements = _parse(body or "")
    except ValueError:
        return _FlattenedResponse("bad_body")
    if type(elements) is not list or any(
        type(element) is not dict for element in elements
    ):
        return _FlattenedResponse("bad_body")
    end_offsets, paths, values = [], [], []
    for element in elements:
        _collect_leaves(element, paths, values)
        end_offsets.append(len(paths))
    texts = [
        v if v is None or isinstance(v, str) else _to_compact_json(v) for v in values
    ]
    names_by_path = {path: _sanitise_surrogates("_".join(path)) for path in set(paths)}
    if len(set(names_by_path.values())) < len(names_by_path):
        return _FlattenedResponse("name_clash")
    return _FlattenedResponse(
        STORED,
        end_offsets,
        list(map(names_by_path.get, paths)),
        list(map(_infer_kind, values)),
        texts,
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse(body: str) -> object:
    decoder = json.JSONDecoder(
        parse_int=_Integer, parse_float=_Float, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(body)
    except RecursionError:
        return parse_without_recursion(body, decoder)


def parse_without_recursion(body: str, decoder: json.JSONDecoder) -> object:
    """Parse like ``decoder.decode`` with no depth limit. The decoder reads only keys and scalars."""
    position = 0

    def peek() -> str:
        nonlocal position
        char_match = _NEXT_CHAR_PATTERN.match(body, position)
        position = char_match.start(1)
        return char_match[1]

    def consume(token: str, required: bool = False) -> bool:
        nonlocal position
        found = peek() == token
        if required and not found:
            raise ValueError(f"expected {token!r} at {position}")
        position += found
        return found

    def begin_value() -> object:
        nonlocal position
        for token, container_type in (("[", list), ("{", dict)):
            if consume(token):
                stack.append(container_type())
                return stack[-1]
        value, position = decoder.raw_decode(body, position)
        return value

    stack: list[list | dict] = []
    root = begin_value()
    while stack:
        node = stack[-1]
        if consume("]" if type(node) is list else "}"):
            stack.pop()
            continue
        if node:
            consume(",", required=True)
        if type(node) is list:
            node.append(begin_value())
        elif peek() == '"':
            key = begin_value()
            consume(":", required=True)
            node[key] = begin_value()
        else:
            raise ValueError(f"expected a key at {position}")
    consume("", required=True)
    return root


def _collect_leaves(document: dict, paths: list, values: list) -> None:
    path, stack = [], [iter(document.items())]
    while stack:
        for key, value in stack[-1]:
            if type(value) is dict:
                path.append(key)
                stack.append(iter(value.items()))
                break
            paths.append((*path, key))
            values.append(value)
        else:
            del stack[-1], path[-1:]


def _infer_kind(value: object) -> str:
    if type(value) is _Integer and len(value) > 18:
        return (
            "integer"
            if len(value) <= 20 and -(2**63) <= int(value) < 2**63
            else "digits"
        )
    return _KINDS[type(value)]


def _to_compact_json(value: object) -> str:
    """Serialise to JSON without whitespace, preserving the source text of numbers."""
    output, stack = [], [value]
    while stack:
        match value := stack.pop():
            case _Punctuation() | _Integer() | _Float():
                output.append(value)
            case str():
                output.append(json.encoder.encode_basestring(value))
            case list():
                parts = [part for item in value for part in (_Punctuation(","), item)]
                stack += reversed([_Punctuation("["), *parts[1:], _Punctuation("]")])
            case dict():
                parts = [
                    part
                    for k, v in value.items()
                    for part in (_Punctuation(","), k, _Punctuation(":"), v)
                ]
                stack += reversed([_Punctuation("{"), *parts[1:], _Punctuation("}")])
            case _:
                output.append({True: "true", False: "false", None: "null"}[value])
    return "".join(output)


def _sanitise_surrogates(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text and text.encode("utf-8", "replace").decode()


def _count_field_kinds(response: _FlattenedResponse) -> list[tuple[str, str, int]]:
    return [
        (*field, n) for field, n in Counter(zip(response.names, response.kinds)).items()
    ]


def _build_documents_array(response: _FlattenedResponse) -> pa.ListArray:
    try:
        texts = pa.array(response.texts, pa.string())
    except UnicodeEncodeError:
        texts = pa.array(map(_sanitise_surrogates, response.texts), pa.string())
    kinds = pa.array(response.kinds, pa.string())
    names = pa.array(response.names, pa.string())
    fields = pa.StructArray.from_arrays([kinds, texts], ["kind", "value"])
    documents = pa.MapArray.from_arrays([0, *response.ends], names, fields)
    return pa.ListArray.from_arrays([0, len(documents)], documents)
