"""Ids must equal the library's own, whatever words the encoder has kept from earlier batches."""

import pyarrow as pa
import pytest

from hashflow.llm import token_ids

# Made-up texts with the cases that decide where a text may be cut.
BATCHES = [["one two, two.", None, "", "a  b \n c"], ["two, one", "don't x.y 1,5", "  é é"], ["", None], ["one" * 500, "<|endoftext|> one"],
           ["a ONE Élan ÉTÉ été Straße ŒUVRE İzmir Σας ñandú e\u0301te\u0301 × ÷ x×y", " one\u0301 two\u0301 \u0301x", "don 't 's re ª º µ"]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kept", [1 << 26, 0])
def test_ids_equal_the_library(name, kept, monkeypatch):
    monkeypatch.setattr(token_ids, "_KEPT", kept)
    encoder = token_ids.TextEncoder(token_ids.tokenizer_file(name))
    for texts in BATCHES + BATCHES:
        expected = [encoder.tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
        assert [x.tolist() for x in encoder(pa.array(texts, pa.string()))] == expected


def test_a_later_task_encodes_only_new_words(monkeypatch):
    definition = token_ids.tokenizer_file("word_bpe_49k.json")
    token_ids.text_encoder(definition)(pa.array(["made up words"]))
    later, encoded = token_ids.text_encoder("".join(list(definition))), []
    encode = later._encode
    monkeypatch.setattr(later, "_encode", lambda words: encoded.extend(words.to_pylist()) or encode(words))
    later(pa.array(["made up words again"]))
    assert encoded == [" again"]
