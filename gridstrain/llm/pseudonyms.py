"""Format-preserving pseudonyms for personal data, as Spark column expressions.

Values are found by pattern and checked: card numbers by their check digit,
addresses by their octets, dates by the calendar. Each valid value is replaced
by a keyed permutation of all values of its format, so equal values stay equal
across documents, different ones stay different, and readers still see an
e-mail address, a card number with a right check digit or a real date.

The permutation is a Feistel network of four rounds: one half is shifted by a
keyed hash of the other, then the halves change places. Text shifts digit by
digit and letter by letter within its kind, so separators and case stay put.
Card and phone numbers shift without their separators, so a number has one
pseudonym however it is grouped.
Addresses shift as two 16-bit numbers. Dates shift within their 28-year
calendar block, whose 10,227 days are 21 times 487.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d-])"
_ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_LOCAL_PHONE = r"(?<![\d+])(?:(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]?\d{4}|\d{3} \d{3}[ .-]\d{4})(?!\d)"
_OTHER = f"{_DATE}|{_ADDRESS}|{_LOCAL_PHONE}|{_SOCIAL}"
# After a plus sign: 8 to 15 digits in any grouping, up to where another value starts.
_NEXT = (rf"(?:\d|[ .-](?!(?<!\+\d{{1,3}}[ .-])(?:{_OTHER}|\d{{13}}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}))\d)")
_PLUS_PHONE = rf"(?<![\d+])\+(?:\d{{1,3}}[ .-]?\(\d{{1,4}}\)[ .-]?\d{_NEXT}{{3,11}}|\d{_NEXT}{{7,14}})(?!\d)"
# Patterns by kind, tried in this order. A card number is looked for inside its whole run of digit groups,
# which is read once and ends where a value of another kind starts.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"[=:](?<=(?i:password|passwd|token|secret|api_?key)\s{0,3}.)\s{0,3}[\x22']?[A-Za-z0-9+/_-]{8,}+",
    "date": _DATE,
    "address": _ADDRESS,
    "phone": f"(?:{_PLUS_PHONE}|{_LOCAL_PHONE})",
    "social": _SOCIAL,
    "card": rf"(?<!\d)(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{_OTHER})\d++)*+",
}
COUNTRY_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
CARD_DIGITS = (16, 15, 14, 13, 17, 18, 19)  # the usual length first
FIRST_YEAR, LAST_YEAR, BLOCK_YEARS = 1901, 2096, 28
ROUNDS = 4
_NUMERIC = "|".join(PATTERNS[k] for k in ("date", "address", "phone", "social", "card"))
# One look at the next character rules out most places before any alternative is tried.
WITHOUT_MAIL = rf"{PATTERNS['secret']}|(?=[\d(+])(?:{_NUMERIC})"
ANY = f"{PATTERNS['email']}|{WITHOUT_MAIL}"


def _quoted(text: str) -> str:
    return "r'" + text.replace("'", "\\x27") + "'"


def _is(value: str, kind: str) -> str:
    if kind == "secret":  # what comes before it is no longer there
        return f"{value} rlike '^[=:]'"
    return f"{value} rlike {_quoted('^(?:' + PATTERNS[kind] + ')$')}"


def _shifted_text(value: str, key: str, letters: int = 26) -> str:
    """Feistel network over the digits and ASCII letters of a text."""
    def moved(first: str, size: int) -> str:
        return f"chr(ascii('{first}') + (ascii(c) - ascii('{first}') + stream) % {size})"

    stream = f"cast(conv(substr(sha2(concat_ws('/', {key}, i, s.b, j div 32), 256), 2 * (j % 32) + 1, 2), 16, 10) as int)"
    char = (f"case when c between '0' and '9' then {moved('0', 10)} when c between 'a' and 'z' then {moved('a', letters)} "
            f"when c between 'A' and 'Z' then {moved('A', letters)} else c end").replace("stream", stream)
    half = f"char_length({value}) div 2"
    start = f"named_struct('a', substr({value}, 1, {half}), 'b', substr({value}, {half} + 1))"
    return (f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> named_struct('a', s.b, 'b', "
            f"array_join(transform(split(s.a, ''), (c, j) -> {char}), '')), s -> concat(s.a, s.b))")


def _shifted_pair(first: str, second: str, sizes: tuple[int, int], key: str, finish: str) -> str:
    """Feistel network over a pair of numbers, each below its size; ``finish`` reads s.a and s.b."""
    noise = "cast(conv(substr(sha2(concat_ws('/', {key}, i, {other}), 256), 1, 12), 16, 10) as bigint)"
    a = f"(s.a + {noise.format(key=key, other='s.b')}) % {sizes[0]}"
    b = f"(s.b + {noise.format(key=key, other='s.a')}) % {sizes[1]}"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('a', cast({first} as bigint), 'b', cast({second} as bigint)), "
            f"(s, i) -> if(i % 2 = 1, named_struct('a', {a}, 'b', s.b), named_struct('a', s.a, 'b', {b})), s -> {finish})")


def _address(v: str, key: str) -> str:
    octet = [f"cast(split({v}, '[.]')[{i}] as int)" for i in range(4)]
    out = "concat_ws('.', s.a div 256, s.a % 256, s.b div 256, s.b % 256)"
    valid = " and ".join(f"{o} <= 255" for o in octet)
    return f"if({valid}, {_shifted_pair(f'{octet[0]} * 256 + {octet[1]}', f'{octet[2]} * 256 + {octet[3]}', (65536, 65536), key, out)}, {v})"


def _date(v: str, key: str) -> str:
    out = v
    for sample, layout in (("____-__-__", "yyyy-MM-dd"), ("__/__/____", "dd/MM/yyyy"), ("__.__.____", "dd.MM.yyyy")):
        for form in (layout, "MM/dd/yyyy") if "/" in layout else (layout,):
            day = f"to_date(try_to_timestamp({v}, '{form}'))"
            block = f"make_date({FIRST_YEAR} + {BLOCK_YEARS} * ((year({day}) - {FIRST_YEAR}) div {BLOCK_YEARS}), 1, 1)"
            number = f"datediff({day}, {block})"
            moved = _shifted_pair(f"{number} % 21", f"{number} div 21", (21, 487), key,
                                  f"date_format(date_add({block}, cast(s.b * 21 + s.a as int)), '{form}')")
            wrong = f"coalesce(year({day}) not between {FIRST_YEAR} and {LAST_YEAR}, true)"
            # A month-first date is only read so where day-first makes no date.
            out = f"case when {v} like '{sample}' and not {wrong} then {moved} else {out} end" if form != "MM/dd/yyyy" else out
            if form == "MM/dd/yyyy":
                first = f"to_date(try_to_timestamp({v}, 'dd/MM/yyyy'))"
                out = f"case when {v} like '{sample}' and {first} is null and not {wrong} then {moved} else {out} end"
    return out


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _regrouped(v: str, changed) -> str:
    """Change the digits of ``v`` alone and put its separators back, so every grouping of a number gets the same digits."""
    def digits(x: str) -> str:
        return f"translate({x}, ' .()-', '')"

    char = f"if({digits('sign')} = '', sign, substr(moved, char_length({digits(f'substr({v}, 1, place + 1)')}), 1))"
    return _let("moved", _let("plain", digits(v), changed("plain")), f"array_join(transform(split({v}, ''), (sign, place) -> {char}), '')")


def _card(v: str, key: str) -> str:
    """A card number that passes its check, with another such number's digits."""
    def changed(plain: str) -> str:
        body = _shifted_text(f"substr({plain}, 1, char_length({plain}) - 1)", key)
        # The last digit is the one that makes the number valid.
        return _let("body", body, "filter(transform(sequence(0, 9), d -> concat(body, d)), n -> luhn_check(n))[0]")

    return _regrouped(v, changed)


def _cards(run: str, key: str) -> str:
    """Replace every valid card number that starts and ends at group borders of a run of digits.

    From left to right, each group is marked with the number of groups of the
    valid number that starts there; the marks then cut the run into numbers and
    single groups. A number of unusual length gives way to one of 16 digits
    that starts inside it. Where valid numbers overlap, the groups left over
    are shifted on their own, so none of their digits stays.
    """
    most, usual = max(CARD_DIGITS), r"rlike r'^\d(?:[ -]?\d){15}$'"
    stretches = ", ".join(rf"regexp_extract(ahead, r'^\d(?:[ -]?\d){{{n - 1}}}(?!\d)', 0)" for n in CARD_DIGITS)
    valid = f"filter(array({stretches}), c -> c != '' and luhn_check(regexp_replace(c, '[ -]', '')))"
    found = (f"transform(parts, (x, i) -> "
             f"{_let('ahead', f'''array_join(slice(parts, i + 1, {most}), '')''', f'''coalesce(get({valid}, 0), '')''')})")
    count = "size(split(c, '[ -]'))"
    counts = (f"transform(found, (c, i) -> case when c = '' then 0 when not c {usual} "
              f"and exists(slice(found, i + 2, {count} - 1), d -> d {usual}) then 0 else {count} end)")
    reached = (f"array_contains(transform(slice(counts, i + 2 - least(i + 1, {most}), least(i + 1, {most})), "
               f"(n, k) -> n + k >= least(i + 1, {most})), true)")
    marked = (f"array_join(transform(parts, (x, i) -> concat(case when counts[i] > 0 then chr(96 + counts[i]) "
              f"when {reached} then '+' else '=' end, x)), '')")
    marks = f"a-{chr(96 + most)}+="
    cut = "|".join([rf"{chr(96 + n)}\d++[ -]?(?:[{marks}]\d++[ -]?){{{n - 1}}}" for n in range(1, most + 1)] + [r"[+=]\d++[ -]?"])
    number = "trim(trailing ' -' from held)"
    changed = (f"case when part like '=%' then held when part like '+%' then {_shifted_text('held', key)} "
               f"else concat({_let('card', number, _card('card', key))}, substr(held, char_length({number}) + 1)) end")
    out = (f"array_join(transform(regexp_extract_all({marked}, r'{cut}', 0), "
           f"part -> {_let('held', f'''regexp_replace(part, '[{marks}]', '')''', changed)}), '')")
    return _let("parts", rf"regexp_extract_all({run}, r'\d+[ -]?', 0)", _let("found", found, _let("counts", counts, out)))


def _after(v: str, lead: str, changed) -> str:
    """Keep what ``lead`` matches at the start and change the rest."""
    kept = f"regexp_extract({v}, {_quoted('^(?:' + lead + ')')}, 0)"
    return f"concat({kept}, {changed(f'substr({v}, char_length({kept}) + 1)')})"


def _pseudonym(v: str, key: str) -> str:
    secret_lead = r"[^=:]*[=:]\s{0,3}[\x22']?"
    hidden = f"substr({v}, char_length(regexp_extract({v}, {_quoted('^(?:' + secret_lead + ')')}, 0)) + 1)"
    rules = {
        "email": f"concat({_shifted_text(f'''split_part({v}, '@', 1)''', key)}, '@', split_part({v}, '@', 2))",
        "secret": f"if({hidden} rlike '^[0-9a-f]+$', {_after(v, secret_lead, lambda x: _shifted_text(x, key, 6))}, "
                  f"{_after(v, secret_lead, lambda x: _shifted_text(x, key))})",
        "date": _date(v, key), "address": _address(v, key),
        "phone": _after(v, COUNTRY_CODE + "|", lambda x: _let("rest", x, _regrouped("rest", lambda d: _shifted_text(d, key)))),
        "social": _shifted_text(v, key), "card": _cards(v, key)}
    return "case " + " ".join(f"when {_is(v, kind)} then {rule}" for kind, rule in rules.items()) + f" else {v} end"


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal values in ``column`` replaced; other columns and row order stay.

    Covers e-mail addresses (the part before @), passwords and tokens after
    their name, dates from 1901 to 2096, IPv4 addresses, phone numbers (ten digits
    in groups, or 8 to 15 after a plus sign; not the country code), social security numbers and card numbers. Values that fail
    their check are left as they are. A null text stays null. ``key`` is the
    secret that the permutation depends on.
    """
    secret = "'" + key.encode().hex() + "'"
    text = "`" + column.replace("`", "``") + "`"

    def changed(pattern: str) -> str:
        values = f"transform(regexp_extract_all({text}, {_quoted(pattern)}, 0), v -> {_pseudonym('v', secret)})"
        # Between the values stands what the same pattern splits off.
        return (f"array_join(flatten(zip_with(split({text}, {_quoted(pattern)}), {values}, "
                f"(gap, v) -> array(gap, coalesce(v, '')))), '')")

    return docs.withColumn(column, F.expr(f"if(contains({text}, '@'), {changed(ANY)}, {changed(WITHOUT_MAIL)})"))


def personal_values(text: Column) -> Column:
    """The values that look like personal data, in order, before any check."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
