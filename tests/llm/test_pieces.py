import io

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from roadspeed.llm.pieces import PieceTransducer, default_model, encode_pieces

ODD = [" a  b\tc\n é 漢 　x", "", None, "a ", "\n\n  \nfoo", "<s> hi <0x0A>", "m².", "🙂🙂 ok", "a" * 5000, "1234567890 =====-----", "x_1 y"]


@pytest.fixture(scope="module")
def both():
    with open(default_model(), "rb") as file:
        model = file.read()
    return PieceTransducer.from_model(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aehinorst ETN.,é1²_\n漢'-"), max_size=60) | st.text(max_size=20))
def test_same_ids_as_the_tokenizer_library(both, text):
    ids = both[0].encode(text)
    assert list(ids) == both[1].encode(text)
    if "▁" not in text:
        assert both[0].decode(ids) == text


def test_odd_texts_round_trip(both, texts):
    rows = {r["doc_id"]: r for r in encode_pieces(texts(ODD)).collect()}
    assert {i: r["piece_ids"] for i, r in rows.items()} == {i: both[1].encode(text or "") for i, text in enumerate(ODD)}
    assert all(r["round_trip"] and r["n_pieces"] == len(r["piece_ids"]) for r in rows.values())
    assert encode_pieces(texts([])).count() == 0


@pytest.mark.parametrize("options, reason", [
    ({"model_type": "unigram", "normalization_rule_name": "identity", "remove_extra_whitespaces": False}, "byte-pair"),
    ({"model_type": "bpe", "normalization_rule_name": "nfkc", "remove_extra_whitespaces": False}, "normaliser"),
    ({"model_type": "bpe", "normalization_rule_name": "identity", "remove_extra_whitespaces": True}, "normaliser"),
])
def test_models_with_other_rules_are_rejected(options, reason):
    model, lines = io.BytesIO(), [f"some words and word {i} of a text" for i in range(200)]
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(lines), model_writer=model, vocab_size=290, byte_fallback=True,
                                             hard_vocab_limit=False, **options)
    with pytest.raises(ValueError, match=reason):
        PieceTransducer.from_model(model.getvalue())
