"""Find secrets in text: known formats, and strings that nothing nearby explains.

Known formats are assignments to names such as ``password``, cloud access keys
and long hexadecimal runs. Further candidates are mixed strings near a word
that hints at a secret. Each is compressed after its surrounding text, with a
dictionary of common identifiers: an ordinary identifier adds few bytes, a
random key adds about as many as it is long. Other mentions of the same string
do not explain it, but a string repeated back to back is filler, not a secret.

Defined results: NULL and empty texts have no spans. Positions count code
points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from orderlake.llm.texts import text_column

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]+")
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

HINT = re.compile(r"passw|passphrase|secret|token|credential|api_?key|private|bearer|authori[sz]ation|signature|access_?key", re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# A text without any of this holds no span.
_WORTH_READING = (
    r"(?i:passw|passphrase|secret|token|credential|api_?key|private|bearer|authori[sz]ation|signature|access_?key)"
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)

# Code words and parts of identifiers, the prior knowledge of the compressor.
IDENTIFIERS = """
abstract access account action address admin alias allow amount api app application archive args array async audit
auth authorization backup balance base bearer binary body boolean branch bucket buffer build button byte cache callback
catalog category certificate channel charset check class client cloud cluster code collection column commit component
config configuration connection const container content context cookie count create credential currency current cursor
customer data database dataset date debug default delete deploy description device dictionary directory disable document
domain download driver enable encoding encrypt endpoint engine entity environment error event example except execute
expire export expression extends extension factory false feature field file filter final first flag folder format
function gateway generate global group handler hash header hidden history host http https identifier image import index
info initial input insert instance integer interface internal invoice item iterator key keyboard label language last
length level library license limit list local location login logout manager map master max memory message metadata method
migration min mode model module monitor name namespace network new node null number object offset old online operation
option order origin output owner package page parameter parent parser partition password path pattern payload payment
permission phone pipeline placeholder platform plugin policy port position prefix primary private process product profile
project property protocol provider proxy public query queue random range read record redirect reference refresh region
register release remote render replace report repository request require reset resource response result return role root
route rule runtime sample schedule schema scope script search secret section security select sequence serial server
service session setting shared signature size sort source stack start state static status storage store stream string
struct style submit subscription suffix summary support switch sync system table tag target task template temporary test
text thread time timeout timestamp title token total trace track transaction transform trigger true type unique update
upload url user username utility valid value variable vendor verify version view void warning webhook width window
worker workflow workspace write your_api_key your_password changeme xxxxxxxxxxxxxxxx 0000000000000000 1234567890123456
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef
"""
# Characters around a candidate that count as its surroundings, and how near a hint must stand.
SURROUNDINGS = 256
HINT_DISTANCE = 48
# Added bytes per character from which a string is unexplained.
NOVEL = 0.72

_dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
_compressor = zstandard.ZstdCompressor(level=19, dict_data=_dictionary, write_content_size=False)


def added_bytes(text: str, start: int, stop: int) -> int:
    """Compressed bytes a string adds to its surroundings, in which other mentions of it are blanked out."""
    value, reach = text[start:stop], SURROUNDINGS + stop - start
    before, after = text[max(0, start - reach) : start], text[stop : stop + reach]
    if not (before[:-1].endswith(value) or after[1:].startswith(value)):
        before, after = (part.replace(value, " " * len(value)) for part in (before, after))
    around = (before[-SURROUNDINGS:] + after[:SURROUNDINGS]).encode()
    return len(_compressor.compress(around + value.encode())) - len(_compressor.compress(around))


def _mixes(value: str) -> bool:
    """Whether a string mixes digits with letters, as keys do and words do not."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, stop, number of the kind) in order."""
    spans = [(*m.span(), 0) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), 1) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), 2) for m in HEX_RUN.finditer(text) if len(m[0]) >= 24]
    spans.sort()
    known, novel, tail = iter(spans), [], 0
    following = next(known, None)
    hints = [m.end() for m in HINT.finditer(text)]
    nearest = 0
    for match in CANDIDATE.finditer(text) if hints else ():
        start, stop = match.span()
        while nearest + 1 < len(hints) and hints[nearest + 1] <= start:
            nearest += 1
        while following is not None and following[0] < stop:
            tail, following = max(tail, following[1]), next(known, None)
        near = hints[nearest] <= start <= hints[nearest] + HINT_DISTANCE
        if near and tail <= start and _mixes(match[0]) and added_bytes(text, start, stop) >= NOVEL * (stop - start):
            novel.append((start, stop, 3))
    return sorted(spans + novel, key=lambda s: (s[0], s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document, spans in order of start, then kind."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            worth = pc.match_substring_regex(texts, _WORTH_READING).to_pylist()
            rows = [
                [{"kind": KINDS[k], "start": a, "stop": b} for a, b, k in find_secrets(texts[i].as_py())] if read else []
                for i, read in enumerate(worth)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,stop:int>>")
