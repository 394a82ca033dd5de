"""Tests for validating and decoding the JSON returned by contract reads.

The malformed results in this module are synthetic.
"""

import json
import random

from tests.building import make_dataframe
from yieldloom.operators.calls import decode_answers
from yieldloom.protocols import PROTOCOLS
from yieldloom.sources.node import RESPONSE_COLUMNS
from yieldloom.sources.schemas import Table

RESPONSES = Table("answers", RESPONSE_COLUMNS, key=())
MAX_DECIMAL_38_STR = "9" * 38
VAULT = [
    '0x"V\\',
    0,
    {"a": None},
    [*[0] * 8, ["é"], ["12"]],
    0,
    [*[1.5] * 9, 500],
    [10**77, 7],
]


def decode_results(spark, protocol, method, results):
    rows = [
        {"protocol": protocol, "method": method, "result": result} for result in results
    ]
    decoded_df = decode_answers(make_dataframe(spark, RESPONSES, rows), PROTOCOLS)
    return {
        row.result: row.records if row.usable else None for row in decoded_df.collect()
    }


def test_scalar_integers_preserve_full_precision(spark):
    valid = {"0": "0", MAX_DECIMAL_38_STR: MAX_DECIMAL_38_STR, " 12\n": "12"}
    invalid = [
        "1" + "0" * 38,
        "-1",
        "1.0",
        "1e3",
        '"5"',
        "007",
        "0x",
        "null",
        "[5]",
        "1 2",
        "١",
    ]
    invalid += ["", None]
    assert decode_results(spark, "silo", "borrowAPY", [*valid, *invalid]) == {
        **{result: [[digits]] for result, digits in valid.items()},
        **dict.fromkeys(invalid),
    }


def test_tuple_types_are_validated_only_at_required_positions(spark):
    valid = {
        f"[1,{MAX_DECIMAL_38_STR},3]": ["1", MAX_DECIMAL_38_STR, "3"],
        f' [ 1 , 2 , {2**63 - 1}, {10**77}, -1.5, "x", null ] ': [
            "1",
            "2",
            str(2**63 - 1),
        ],
    }
    invalid = [
        "[1,2]",
        f"[1,2,{2**63}]",
        f"[1,{10**38},3]",
        '[1,"2",3]',
        "[1,2.0,3]",
        "[1,null,3]",
        "[1,[2],3]",
        "[1,true,3]",
        "[1,2,3",
        "[1,2,3]]",
        "[1,2,3] 4",
        "[1,2,3,]",
        "[1,2,3,NaN]",
        "[1,2,3,'x']",
        '"[1,2,3]"',
        '[1,2,3],["end"]]',
        '{"0":1}',
    ]
    assert decode_results(
        spark, "dolomite", "getMarketCachedIndex", [*valid, *invalid]
    ) == {
        **{result: [values] for result, values in valid.items()},
        **dict.fromkeys(invalid),
    }


def reference_vault_records(text):
    """Parse vault records with Python's JSON parser, returning None for invalid input."""

    def extract_field(node, expected_type, *path):
        for index in path:
            if type(node) is not list:
                raise ValueError
            node = node[index]
        if type(node) is not expected_type or (
            expected_type is int and not 0 <= node < 10**38
        ):
            raise ValueError
        return node

    fields = [(str, 0), (int, 6, 1), (int, 5, 9), (str, 3, 9, 0), (str, 3, 8, 0)]
    try:
        return [
            [str(extract_field(vault, *field)) for field in fields]
            for vault in extract_field(json.loads(text), list)
        ]
    except (ValueError, IndexError):
        return None


def test_decoding_fuzzed_lists_matches_strict_parser(spark):
    rng = random.Random(1)
    valid_json = json.dumps([VAULT, VAULT], separators=(",", ":"))
    results = {
        valid_json,
        "[]",
        "[[]]",
        "[null]",
        "[5]",
        "{}",
        json.dumps([json.dumps(VAULT)]),
    }
    while len(results) < 2000:
        offset = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'[]{}",:\\ .e19'])
        results.add(
            valid_json[:offset] + replacement + valid_json[offset + rng.randrange(3) :]
        )
    expected = {result: reference_vault_records(result) for result in results}
    assert expected[valid_json] == [['0x"V\\', "7", "500", "12", "é"]] * 2
    assert decode_results(spark, "fluid", "getVaultsEntireData", results) == expected


def test_large_results_are_decoded_without_truncation(spark):
    long_name = '\\"' * 50_000
    result = json.dumps([VAULT] * 3000 + [[long_name, *VAULT[1:]]])
    assert decode_results(spark, "fluid", "getVaultsEntireData", [result])[
        result
    ] == reference_vault_records(result)
