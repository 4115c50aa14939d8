"""Test streaming JSON array parsing across chunk boundaries. The malformed inputs are synthetic."""

import io

import pytest

from firmlake.functions.json_items import stream_items

ITEMS = [
    "-12345678901234567890.50e+400",
    "false",
    '"long text, ], \\" and \\ud83d\\ude00"',
    '{"a": [1, {}]}',
    "7",
]


def test_preserves_item_text_at_every_chunk_size():
    text = f" [{' , '.join(ITEMS)}{' ' * 40}]\n"
    for chunk_size in range(1, len(text) + 2):
        assert list(stream_items(io.StringIO(text), chunk_size)) == ITEMS
        assert list(stream_items(io.StringIO("[ ]"), chunk_size)) == []


@pytest.mark.parametrize(
    "text", ["", "[", "[1,]", "[1 2]", '["open', "[1] 2", "[NaN]", '[{"a": 1]', "{}"]
)
@pytest.mark.parametrize("chunk", [1, 100])
def test_malformed_array_raises_value_error(text, chunk):
    with pytest.raises(ValueError):
        list(stream_items(io.StringIO(text), chunk))


def test_yields_items_and_fails_fast_without_reading_entire_input():
    source = io.StringIO('[{"a": 1}, {"a": junk}' + ", 1" * 10_000 + "]")
    items = stream_items(source, 64)
    assert next(items) == '{"a": 1}'
    with pytest.raises(ValueError):
        next(items)
    assert source.tell() <= 128
