"""Main text of pages with misleading names, and token ids of texts that hold special tokens."""

import os

import pytest
from tokenizers import Tokenizer

from adstar.llm.extraction import main_text
from adstar.llm.tokens import tokenizer

ARTICLE = " ".join(f"word{k}" for k in range(120))


@pytest.mark.parametrize("inner", ["<p>{}</p>", "<article><p>{}</p></article>"])
@pytest.mark.parametrize(
    "wrapper", ['<div class="content has-sidebar">', '<div id="share-page"><div class="comments-open">', '<html class="js cookie-set"><body>']
)
def test_names_of_a_wrapper_do_not_hide_the_article(wrapper, inner):
    page = wrapper + "<nav>home news about</nav>" + inner.format(ARTICLE) + '<div class="sidebar">most read today</div></div>'
    assert main_text(page, {}) == ARTICLE


def test_comments_stay_out():
    page = f'<div class="page"><p>{ARTICLE}</p><div class="comments"><p>{ARTICLE.upper()}</p></div></div>'
    assert main_text(page, {}) == ARTICLE


@pytest.mark.parametrize("special", [True, False])
def test_special_tokens_in_texts(special):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = not special
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a" + " " * 100_001 + "<|endoftext|>", "<|endoftext|", "none"):
        assert tokenizer(folder).encode(text, special).tolist() == plain.encode(text, add_special_tokens=False).ids
