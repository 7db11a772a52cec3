"""Personal data in texts: patterns propose, checksums confirm, context decides.

Everything here is a Spark SQL expression, so the search runs in the JVM.

A pattern proposes spans, leftmost first and without overlap. A check on the
proposed characters confirms them: the range of address parts, the number of
digits, the Luhn sum of card numbers, the remainder by 97 of account numbers.
Each kind starts from a score of its own; a word that usually stands by such
data shortly before or after the span adds to it. Spans from 0.5 up are reported.
E-mail and IP addresses, card numbers and international phone numbers are
certain enough without context. A local phone number, a social security number
or a long hexadecimal string needs it.

The quantifiers are possessive and the patterns start only where a run of their
characters starts, so the time grows with the length of a text, not its square.
Nor does it with the number of finds: a fold copies its state at every step, so
positions are added up over short blocks, and characters are taken from pieces
of the text instead of counting from its start each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmarket.sources.tables import read_table

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
THRESHOLD = 0.5

_BLOCK = 64
_PIECE_CHARS = 256
_WHOLE_WORDS = rf"(?s)^.{{0,{CONTEXT_CHARS}}}(?!\w)"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) ->
  if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))), 0, (a, b) -> a + b) % 10 = 0"""
# The first four characters go to the end, letters count from 10 on, and 1 must remain by 97.
_MOD97 = """aggregate(split(regexp_replace(upper(replace(found, ' ', '')), '^(.{4})(.*)$', '$2$1'), ''), 0, (rest, char) ->
  if(char BETWEEN '0' AND '9', rest * 10 + ascii(char) - 48, rest * 100 + ascii(char) - 55) % 97) = 1"""


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``sign`` is a cheap test that a text must pass to be searched, ``valid`` the
    SQL condition that confirms the characters ``found``.
    """

    name: str
    sign: str
    pattern: str
    valid: str = "true"
    score: float = 1.0
    context: str = ""


BASE_KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"found RLIKE r'^(?:{_OCTET}\.){{3}}{_OCTET}$'"),
    Kind("card", "[0-9](?:[ -]?[0-9]){11}", "[0-9](?:[ -]?[0-9])++",
         f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
)
FURTHER_KINDS = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _MOD97),
    Kind("local_phone", "[0-9]{3}[ -][0-9]{4}", r"(?<![0-9+-])\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9-])",
         score=0.3, context=r"\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp)\b"),
    Kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         score=0.3, context=r"\b(?:ssn|social security)\b"),
    Kind("secret", "[0-9A-Fa-f]{32}", "(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])",
         score=0.2, context=r"\b(?:token|secret|password|api[ _-]?key|credential)s?\b"),
)
KINDS = BASE_KINDS + FURTHER_KINDS
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of ``text`` by start, then by the order of ``kinds``.

    An array of (start, rank, kind, end, score) in code points, end exclusive;
    empty for a NULL or empty text.
    """
    spans = ", ".join(_spans_of(kind, rank) for rank, kind in enumerate(kinds))
    return _applied(F.coalesce(text, F.lit("")), f"text -> array_sort(flatten(array({spans})))")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping ``spans`` replaced by its first kind, as in ``[EMAIL]``."""
    reached = _before_each("transform(it.spans, span -> span.`end`)", "greatest(a, b)")
    label = f"concat({_cut('by.pieces', 'get(by.reached, place)', 'span.start')}, '[', upper(span.kind), ']')"
    rest = _cut("by.pieces", "greatest(element_at(by.reached, -1), element_at(it.spans, -1).`end`)", "length(it.text)")
    return _applied(F.struct(text.alias("text"), spans.alias("spans")), f"""it -> if(size(it.spans) = 0, it.text,
      transform(array(named_struct('reached', {reached}, 'pieces', {_pieces('it.text')})), by -> concat(array_join(
        transform(it.spans, (span, place) -> if(span.start >= get(by.reached, place), {label}, '')), ''), {rest}))[0])""")


def without_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind; every row and column stays."""
    return documents.withColumn(text, redacted(F.col(text), personal_data(F.col(text))))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    base = [kind.name for kind in BASE_KINDS]

    def number_of(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(number_of, base),
        F.sha2(joined(F.filter("found", lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def _applied(value: Column, function: str) -> Column:
    """A SQL function of one argument applied to ``value``, which is computed once."""
    return F.call_function("transform", F.array(value), F.expr(function)).getItem(0)


def _spans_of(kind: Kind, rank: int) -> str:
    """SQL for the valid spans of one kind in ``text``: what lies between the matches gives their positions."""
    parts = f"""zip_with(split(text, r'{kind.pattern}', -1), regexp_extract_all(text, r'{kind.pattern}', 0), (between, found) ->
      named_struct('found', found, 'size', length(between) + coalesce(length(found), 0)))"""
    placed = f"""transform(array({parts}), parts -> filter(
      zip_with(parts, {_before_each('transform(parts, part -> part.size)', 'a + b')}, (part, before) -> named_struct(
        'start', before + part.size - length(part.found), 'end', before + part.size, 'found', part.found)),
      one -> one.found IS NOT NULL AND transform(array(one.found), found -> {kind.valid})[0]))[0]"""
    score = f"{kind.score}D"
    if kind.context:
        before = _cut("pieces", f"greatest(one.start - {CONTEXT_CHARS}, 0)", "one.start")
        after = f"regexp_extract({_cut('pieces', 'one.`end`', f'one.`end` + {CONTEXT_CHARS + 1}')}, r'{_WHOLE_WORDS}', 0)"
        score += f" + if(lower(concat_ws('\\n', {before}, {after})) RLIKE r'{kind.context}', {CONTEXT_SCORE}D, 0D)"
    spans = f"""filter(transform({placed}, one -> named_struct('start', one.start, 'rank', {rank}, 'kind', '{kind.name}',
      'end', one.`end`, 'score', {score})), one -> one.score >= {THRESHOLD}D)"""
    if kind.context:
        spans = f"transform(array({_pieces('text')}), pieces -> {spans})[0]"
    return f"if(text RLIKE r'{kind.sign}', {spans}, CAST(array() AS {_SPANS}))"


def _before_each(values: str, merge: str) -> str:
    """SQL for what ``merge`` makes of all earlier ones of some whole numbers, for each of them, from 0 on."""
    def fold(items: str, start: str, total: str) -> str:
        return f"""aggregate({items}, named_struct('at', {start}, 'before', CAST(array() AS array<int>)), (done, item) ->
          named_struct('at', {total}, 'before', array_append(done.before, done.at)), done -> done.before)"""
    over_blocks = fold("blocks", "0", f"aggregate(item, done.at, (a, b) -> {merge})")
    within = fold("block", "start", f"aggregate(array(item), done.at, (a, b) -> {merge})")
    return f"""transform(array({values}), numbers -> transform(array(
      transform(sequence(0, int(size(numbers) div {_BLOCK})), n -> slice(numbers, n * {_BLOCK} + 1, {_BLOCK}))),
      blocks -> flatten(zip_with(blocks, {over_blocks}, (block, start) -> {within})))[0])[0]"""


def _pieces(text: str) -> str:
    """SQL for ``text`` in pieces of equal length."""
    return f"regexp_extract_all({text}, r'(?s).{{1,{_PIECE_CHARS}}}', 0)"


def _cut(pieces: str, start: str, end: str) -> str:
    """SQL for the characters from ``start`` to before ``end`` of a text in :func:`_pieces`."""
    first = f"greatest({start} - n * {_PIECE_CHARS}, 0)"
    return f"""array_join(transform(sequence(int({start} div {_PIECE_CHARS}), int({end} div {_PIECE_CHARS})), n ->
      substring(get({pieces}, n), {first} + 1, least({end} - n * {_PIECE_CHARS}, {_PIECE_CHARS}) - {first})), '')"""
