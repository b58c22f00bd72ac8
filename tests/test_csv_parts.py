"""Staged CSV parts split only between records, whatever the quoting."""

from __future__ import annotations

import csv
import io
import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealerlens.sources.archives import _copy_member

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r1é')), max_size=12)
ROWS = st.lists(st.tuples(FIELD, FIELD), min_size=0, max_size=40)


def _render(rows) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["a", "b"])
    writer.writerows(rows)
    return out.getvalue().encode()


def _parts(data: bytes, limit: int) -> list[bytes]:
    parts = []

    class Sink(io.BytesIO):
        def close(self):
            if not self.closed:
                parts.append(self.getvalue())
            super().close()

    _copy_member(io.BufferedReader(io.BytesIO(data)), lambda k: Sink(), limit)
    return parts


@settings(max_examples=200, deadline=None)
@given(rows=ROWS, limit=st.integers(min_value=1, max_value=64))
def test_parts_parse_to_the_same_records(rows, limit):
    data = _render(rows)
    parts = _parts(data, limit)
    records = []
    for part in parts:
        parsed = list(csv.reader(io.StringIO(part.decode(), newline="")))
        assert parsed[0] == ["a", "b"]
        records.extend(parsed[1:])
    assert records == list(csv.reader(io.StringIO(data.decode(), newline="")))[1:]


def test_a_stray_quote_cuts_no_record():
    """Made-up rows whose unquoted text holds single quotes, among quoted line breaks."""
    rows = [f'{i},5" pipe' if i % 7 == 0 else f'{i},"two\nlines, ""{i}"""' for i in range(300)]
    parts = _parts(("a,b\n" + "\n".join(rows) + "\n").encode(), 64)
    assert len(parts) > 50
    found = [part.removeprefix(b"a,b\n").decode() for part in parts]
    assert all(text == "" or text.split(",")[0].isdigit() for text in found)
    assert "".join(found) == "\n".join(rows) + "\n"


def test_a_quote_that_is_never_closed_is_an_error(monkeypatch):
    from dealerlens.sources import archives

    monkeypatch.setattr(archives, "RECORD_BYTES", 1000)
    with pytest.raises(ValueError, match="a quote may not be closed"):
        _parts(b'a,b\n1,"open\n' + b"2,x\n" * 1000, 64)


def test_the_next_block_is_read_while_one_is_written():
    data, reads, ahead = b"a\n" + b"1\n" * 100, [], threading.Event()

    class Source(io.BytesIO):
        def read(self, size=-1):
            reads.append(size)
            if len(reads) == 3:  # the header's block, the next one, and one more
                ahead.set()
            return super().read(size)

    class Sink(io.BytesIO):
        def write(self, text):
            assert text == b"a\n" or ahead.wait(60), "writing holds up reading"
            return super().write(text)

    assert _copy_member(Source(data), lambda k: Sink(), 64)[1] == len(data) - 2


def test_several_parts_are_written_at_the_same_time():
    both, closed = threading.Barrier(2, timeout=60), []

    class Sink(io.BytesIO):
        def __init__(self, number):
            super().__init__()
            self.number = number

        def write(self, text):
            if self.number < 2 and text == b"a\n":
                both.wait()
            return super().write(text)

        def close(self):
            if self.number not in closed:
                closed.append(self.number)

    parts, _ = _copy_member(io.BytesIO(b"a\n" + b"1\n" * 500), Sink, 64)
    assert parts > 5 and closed == list(range(parts))
