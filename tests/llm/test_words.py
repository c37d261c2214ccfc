import pyarrow as pa

from ledgerlint.llm.words import split_words, word_tokenizer

TEXTS = [
    "It's a plain text, with stops. And 12 digits!", "", None, " \n\t ", "ÉCOLE école É. ß, ﬁn. é., ñ.",
    "x., y.. ,. ., don't 'tis", "a<|endoftext|>b <|ENDOFTEXT|>", "Σας ΑΣ İ K. 中文。 日本, ### %%% a|b", "word " * 5000,
]


def test_cached_ids_equal_the_tokenizers_own(tokenizer):
    words = word_tokenizer(tokenizer)
    for texts in (pa.array(TEXTS), pa.array(["before", *TEXTS]).slice(1)):
        ids, begins = words.encode(texts, 1)
        for k, text in enumerate(TEXTS):
            assert ids[begins[k] : begins[k + 1]].tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_split_words_handles_nulls_and_blank_texts():
    starts, codes, words = split_words(pa.array(["a b a", None, "\t", "b\n"]))
    assert starts.tolist() == [0, 3, 3, 3, 4]
    assert [words[int(c)].as_py() for c in codes] == ["a", "b", "a", "b"]
