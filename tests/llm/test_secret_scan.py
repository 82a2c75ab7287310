"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from scrubline.llm.assignments import find_assigned_literals
from scrubline.llm.queries import secret_spans
from scrubline.llm.secret_scan import SECRET_KINDS, find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    write_input_folder,
    create_df,
    generate_random_strings,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SECRET_LITERAL_CASES = {
    'dbPassword: str = "c0rrect h@rse!"': ["c0rrect h@rse!"],
    'a = "tr0ub"\nb = a + "4dor&3"\nclient_secret = b\nuser = "administrator"': [
        "tr0ub",
        "4dor&3",
    ],
    'x = "old value"; x = "new value"; const authToken = `${x}`;': ["new value"],
    '{"user": "somebody", "pwd": "say \\"what\\""}': ['say \\"what\\"'],
    "SEED=k9!zzQ\nexport DB_PASS=$SEED": ["k9!zzQ"],
    "db.password=${vault.value}\nvault.value=s3cr3t!": ["s3cr3t!"],
    "base: &shared p4ss-w0rd\nmail:\n  passphrase: *shared": ["p4ss-w0rd"],
    'token = os.getenv("SERVICE_TOKEN", "fall back")': ["fall back"],
    "apiKey: process.env.KEY || 'fall back'": ["fall back"],
    "$part = 'left!'; $config['secret'] = $part . 'right';": ["left!", "right"],
    '<Password>hunt3r2</Password><add key="ApiKey" value="no way!"/>': [
        "hunt3r2",
        "no way!",
    ],
    '#define WIFI_PSK "home sweet"\nconnect(host="example.org", passwd="let me in")': [
        "home sweet",
        "let me in",
    ],
    'private_key = """first\nsecond"""': ["first\nsecond"],
    'private_key = (\n  "line one"  # first\n  "line two"\n  "line 3"\n)\n"no"': [
        "line one",
        "line two",
        "line 3",
    ],
    'secret = "left part"\n    + "right part"\n"a docstring"': [
        "left part",
        "right part",
    ],
    'password =\n    "next line!"': ["next line!"],
    "tls:\n  private_key: |-\n    BEGIN KEY\n\n    Zm9vYmFy\n  port: 443443": [
        "BEGIN KEY",
        "Zm9vYmFy",
    ],
    "app.yaml: |\n  secret: >\n    inner value\n  PWD=s3cr3t!": [
        "inner value",
        "s3cr3t!",
    ],
    'user, password = "bob smith", "c0rrect h@rse 99"': ["c0rrect h@rse 99"],
    'x = 1; const [pwd, user] = ["c0rrect h@rse", "bob smith"]': ["c0rrect h@rse"],
    'connect(host, password="let me in", "other thing")': ["let me in"],
    'private_key = "/k9Zq81/Xa+7"; pwd = "%Tr0ub4dor&3xyz"': [
        "/k9Zq81/Xa+7",
        "%Tr0ub4dor&3xyz",
    ],
    f'{"very_" * 24}_pwd: {"Long." * 20}Type = "long name!"': ["long name!"],
    f'{"a" * 300} = "far away!"; token = {"b." * 40}getenv("T", "${{{"a" * 300}}}")': [
        "far away!"
    ],
    'user = "bob smith"\n+password = "in a diff"': ["in a diff"],
    'PASSWORD=\nUSER=admin123\n"token":\n  "expires": "next week"\nclass Secret:\n    """A docstring."""': [],
    'private_key = "/etc/keys/server"; secret = "~/.ssh/id_rsa"; pwd = "%DB_PASSWORD%"; token = "%(token)s"': [],
    'password = getpass("Your password: ")': [],
    'password = "changeme"; token = "<your token>"; secret = "********"; pwd = "abc"': [],
    'password_hint = "my first pet"; tokenizer = "byte-level"; bypass = "the north road"': [],
    "It's no secret: everybody knows that it's raining.": [],
    "token = other_token\npassword = settings.PASSWORD2": [],
}


def brute_force(text):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]


def test_base_spans_match_reference_regexes_and_appear_in_output(spark, tmp_path):
    fragments = [
        "Token",
        "to\u212aen",
        "API_key",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
        "😀",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_random_strings(1, fragments, 2000, 30)]
    rows_by_id = by_id(
        secret_spans(
            spark, write_input_folder(tmp_path, documents=table(enumerate(texts)))
        )
    )
    for doc_id, expected_spans in enumerate(map(brute_force, texts)):
        row = rows_by_id[doc_id]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("literal")
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in SECRET_KINDS[:3]
        ]


def test_literals_are_scored_by_assignment_target(spark):
    rows = find_secrets(create_df(spark, enumerate(SECRET_LITERAL_CASES))).collect()
    assert {
        row.text: [row.text[literal.start : literal.end] for literal in row.literals]
        for row in rows
    } == SECRET_LITERAL_CASES


def test_handles_long_duplicate_and_null_rows_with_conflicting_columns(spark):
    pathological_code = (
        'a = "ha"\n'
        + "a = a + a\n" * 20_000
        + 's += "x"\n' * 20_000
        + "z" * 500_000
        + ' = "'
        + "\\" * 99_999
    )
    rows = [
        (1, 'k = "p@ss word"; pwd = k'),
        (1, 'k = "p@ss word"; pwd = k'),
        (None, None),
        (2, "token = abcd1234"),
    ]
    rows.append((3, f'{pathological_code}\npin_code = 1\nsecret = "the end!"'))
    docs_df = with_conflicting_columns(create_df(spark, rows), "literals", "fields")
    result_df = find_secrets(docs_df).selectExpr(
        "doc_id", "literals.target", "size(base_spans)", "size(added_spans)"
    )
    assert collect_tuples(result_df) == [
        (None, [], 0, 0),
        *[(1, ["pwd"], 0, 1)] * 2,
        (2, ["token"], 1, 0),
        (3, ["secret"], 0, 1),
    ]
    assert find_secrets(create_df(spark, [])).count() == 0


def test_scans_credential_dense_text_in_linear_time(spark):
    docs_df = create_df(
        spark, [(1, "token = abcd1234\n" * 50_000), (2, "a=" * 200_000 + "f(")]
    )
    assert collect_tuples(
        find_secrets(docs_df).selectExpr("size(literals)", "size(added_spans)")
    ) == [(0, 0), (50_000, 0)]


def test_reports_most_sensitive_target_and_resolves_ties_to_last(spark):
    result_df = find_secrets(
        create_df(spark, [(1, 'salt = "p@ss word"; pwd = salt; pw = salt')])
    )
    assert collect_tuples(
        result_df.selectExpr("inline(literals)"), "target", "score"
    ) == [("pwd", pytest.approx(0.9 * 0.8))]


def test_constant_propagation_preserves_all_literals(spark):
    lines = [
        f"MadeUpKeyLine{i:03}" for i in range(50)
    ]  # Synthetic placeholder for a PEM key.
    concat_code = "pem = " + " +\n".join(f'"{line}"' for line in lines)
    append_code = 'pem = ""\n' + "\n".join(f'pem += "{line}"' for line in lines)
    rows = find_secrets(
        create_df(
            spark,
            enumerate(
                f"{code}\nprivate_key = pem" for code in (concat_code, append_code)
            ),
        )
    ).collect()
    actual = [
        [
            (row.text[literal.start : literal.end], literal.target)
            for literal in row.literals
        ]
        for row in rows
    ]
    assert actual == [[(line, "private_key") for line in lines]] * 2


def test_propagates_many_literals_to_many_targets_in_linear_time(spark):
    text = 's = ""\n' + "".join(f's += "q"\nsecret_{i:05} = s\n' for i in range(20_000))
    result_df = find_secrets(create_df(spark, [(1, text)])).selectExpr(
        "size(literals)", "array_distinct(literals.target)"
    )
    assert collect_tuples(result_df) == [(20_000, ["secret_19999"])]


def test_propagation_matches_evaluation_of_random_programs():
    rng = random.Random(1)
    names = ["a", "b", "c", "pwd"]
    layouts = [
        ("", " + ", ""),
        ("", "\n  + ", ""),
        ("(\n  ", " +\n  ", "\n)"),
        ("\n  ", " + \\\n", ""),
    ]
    for _ in range(500):
        bindings, expected, lines = {}, set(), []
        for step, name in enumerate(names + rng.choices(names, k=8)):
            operands = [
                rng.choice([f'"text {step} {n}"', *bindings])
                for n in range(rng.randint(1, 3))
            ]
            operator = rng.choice(["=", "+="]) if name in bindings else "="
            assigned = set().union(
                *(bindings.get(operand, {operand.strip('"')}) for operand in operands)
            )
            bindings[name] = assigned | bindings[name] if operator == "+=" else assigned
            expected |= bindings[name] if name == "pwd" else set()
            prefix, separator, suffix = rng.choice(layouts)
            lines.append(
                f"{name} {operator} {prefix}{separator.join(operands)}{suffix}"
            )
        literals = find_assigned_literals(
            "\n".join(lines), lambda name: name == "pwd", min_length=1
        )
        assert {literal.value for literal in literals} == expected, lines


@pytest.mark.parametrize(
    "piece",
    ["a", "a.", "a, ", "a: ", "a=\n", "a=(", "${", "a: |\n ", "<a>", "get", "\n", " #"],
)
def test_lexer_is_not_quadratic_on_repetitive_input(piece):
    text = f'x = {piece * 100_000};;\npwd = "the end!"'
    assert [
        literal.value
        for literal in find_assigned_literals(
            text, lambda name: name == "pwd", min_length=1
        )
    ] == ["the end!"]
