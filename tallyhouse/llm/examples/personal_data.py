"""Synthetic texts with labelled PII spans, plus hard negatives: numbers and codes that resemble PII."""

import re
import string
from collections.abc import Callable
from random import Random
from typing import NamedTuple

from tallyhouse.llm.examples.prose import WORDS, generate_filler_text
from tallyhouse.llm.pii_candidates import is_iban, passes_luhn

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# In a template, `<d4>` expands to four random characters from alphabet d, `<w>` to a word, `<W>` to a capitalised word.
_ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "x": "0123456789abcdef",
    "u": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits * 3 + "!#%&",
}


class _PiiCase(NamedTuple):
    """Prefix templates (`leads`) and value templates (`shapes`) for a PII `kind`, which is None for negatives."""

    kind: str | None
    leads: str
    shapes: str
    condition: Callable[[str], bool] = bool


def _fails_luhn(value: str) -> bool:
    return not passes_luhn(value)


_CARD_TEMPLATES = (
    "4<d15>|5<d3> <d4> <d4> <d4>|4<d3>-<d4>-<d4>-<d4>|5<d3>.<d4>.<d4>.<d4>"
)
_DATE_TEMPLATES = "<n1>/1<d1>/19<d2>|2<n1>.0<n1>.19<d2>|19<d2>-0<n1>-1<d1>|<n1> March 19<d2>|June 1<d1>, 200<d1>"
_HASH_TEMPLATES = "<x32>|<x40>|<x64>|<a28>|<x8>-<x4>-<x4>-<x4>-<x12>"
_SECRET_PREFIXES = 'password=|password: |pwd=|token = "|api_key=|"secret": "|access_token=|Authorization: Bearer '
_NON_PII_PREFIXES = "||order |invoice no. |tracking number |serial |ref: |part |ticket #|total |timestamp "

_CASES = (
    _PiiCase(
        "email",
        "|mail me: |contact ",
        "<w>.<w>@<w>.example|<w> [at] <w> [dot] org|<w><d2>(at)<w>.com",
    ),
    _PiiCase(
        "email",
        "|email |write to |reach me: ",
        "<w> at <w> dot com|<w>.<w> at <w> dot co dot uk",
    ),
    _PiiCase(None, "(1) |see 2: ", "<w> at <w>.com|<w> at <w>.org"),
    _PiiCase(
        "ip",
        "|client |IP: |host ",
        "2001:db8:<x4>::<x3>|fe80::<x4>:<x4>:<x4>|2001:db8:<x4>:<x2>:<x4>:<x4>:<x4>:<x4>",
    ),
    _PiiCase(
        None,
        "|at |version |build ",
        "1<d1>:<n1><d1>:<d2>|<n1>:<d2>:<d2>|<n1>.<d1>.<n4>.<d2>|<n4>.<d3>.<d3>.<d3>|a::b",
    ),
    _PiiCase("card", "|card |Visa |paid with ", _CARD_TEMPLATES, passes_luhn),
    _PiiCase("card", "<d4> |<d2> |<n2>.<d2> ", "4<d15>|5<d15>", passes_luhn),
    _PiiCase("card", "card number |credit card: |Visa ", _CARD_TEMPLATES, _fails_luhn),
    _PiiCase(
        None,
        _NON_PII_PREFIXES,
        f"{_CARD_TEMPLATES}|<d16>|<d13>|<d22>|978-<d1>-<d4>-<d4>-<d1>",
        _fails_luhn,
    ),
    _PiiCase(
        "phone",
        "||call |tel. |phone: ",
        "(<n3>) 555-<d4>|<n3>-555-<d4>|<n3>.555.<d4>|+1 (<n3>) 555-<d4>",
    ),
    _PiiCase(
        "phone",
        "||call |Telefon |mobile: ",
        "020 7946 0<d3>|0<n1> <d2> <d2> <d2> <d2>|(0<n2>) <d7>|0<n3>/<d6>",
    ),
    _PiiCase(
        "phone",
        "call me on |tel |phone number is |fax: ",
        "<n3>555<d4>|<n3> 555 <d4>|07700900<d3>",
    ),
    _PiiCase(
        None,
        _NON_PII_PREFIXES,
        "<d10>|1<d9>|<d9>|0<d8>|<n3> <d3> <d4> <d2>|<u2>-<n3>-<d3>-<d4>|0<d1>.<d2>.20<d2>",
    ),
    _PiiCase(
        None,
        "order |invoice |part no. |SKU |ISBN ",
        "<n3>-<d3>-<d4>|<n3>-<d2>-<d4>|0<d2>-<d7>",
    ),
    _PiiCase("national_id", "|SSN |social security number: ", "<n3>-<n2>-<n4>"),
    _PiiCase(
        "national_id", "SSN: |ssn |tax id |social security no. ", "<n9>|<n3> <n2> <n4>"
    ),
    _PiiCase(
        "iban",
        "|IBAN |account: ",
        "DE<d20>|DE<d2> <d4> <d4> <d4> <d4> <d2>|GB<d2> TEST <d4> <d4> <d4> <d2>",
        is_iban,
    ),
    _PiiCase(
        None,
        _NON_PII_PREFIXES,
        "AB<d10>|XK<d2><u8>|RR<d18>",
        lambda value: not is_iban(value),
    ),
    _PiiCase(
        "secret",
        f"key |export ID=|hash |{_NON_PII_PREFIXES}",
        "AKIA<u16>|ghp_<a36>|xoxb-<d12>-<a24>|sk_live_<a24>|AIza<a35>",
    ),
    _PiiCase(
        "secret",
        _SECRET_PREFIXES,
        f"<p8>|<p12>|<x18>|<W><W><d2>|<w>_<d4>|{_HASH_TEMPLATES}",
    ),
    _PiiCase("secret", "the token is |my API key is |secret ", _HASH_TEMPLATES),
    _PiiCase(
        None,
        _SECRET_PREFIXES,
        "get_<w>()|${<w>_<w>}|********|xxxxxxxx|self.<w>|os.environ[<w>]|required|{{<w>_id}}",
    ),
    _PiiCase(None, "|||commit |sha256: |checksum |uuid |build ", _HASH_TEMPLATES),
    _PiiCase(
        None,
        "|1. |see: ",
        "<w>-<w>-<w>-<w>-<w>-<w>-<d4>|/<w>/<w>/<w>_<w>/<w>/<w>|<w><w><w><w><w><w><w><w>",
    ),
    _PiiCase(
        "birth_date",
        "born |born on |date of birth: |DOB |birthday is ",
        _DATE_TEMPLATES,
    ),
    _PiiCase(None, "||on |since |published |updated: |until ", _DATE_TEMPLATES),
    _PiiCase(
        "address",
        "|lives at |address: |ship to ",
        "<n1><d1> <W><w> Street|<n3> <W><w> <W><w> Ave|<n1> <W><w> Road",
    ),
    _PiiCase(
        None,
        "|about |after ",
        "<n1> minutes down the road|<n2> mile drive|<n1> steps along the way|<n4> took place",
    ),
)


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[2]:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
        return rng.choice(WORDS).capitalize() if match[1] == "W" else rng.choice(WORDS)

    return re.sub(r"<(\w)([0-9]*)>", expand_placeholder, template)


def generate_labelled_texts(
    examples_per_case: int = 200, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate (text, spans) pairs, where each PII span is (kind, start, end)."""
    rng, examples = Random(seed), []
    for case in _CASES * examples_per_case:
        template = rng.choice(case.shapes.split("|"))
        while not case.condition(value := _fill_template(rng, template)):
            pass
        prefix = _fill_template(rng, rng.choice(case.leads.split("|")))
        before = (
            f"{generate_filler_text(rng, 0, 8)}{rng.choice([' ', ' ', ', ', '. ', '.\n'])}".lstrip(
                ",. \n"
            )
            + prefix
        )
        after = (
            '"' * prefix.endswith('"')
            + rng.choice([" ", " ", ", ", "\n"])
            + generate_filler_text(rng, 0, 8)
        )
        spans = (
            [(case.kind, len(before), len(before) + len(value))] if case.kind else []
        )
        examples.append((before + value + after, spans))
    return examples
