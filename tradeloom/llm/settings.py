"""Production parameters for the corpus queries and the corpus pipeline."""

from __future__ import annotations

from dataclasses import replace

from tradeloom.llm.mixing import WILDCARD, MixtureConfig
from tradeloom.llm.packing import SequenceLimits

TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZERS = (TOKENIZER, "byte_bpe_50k.json")
END_ID = 1

DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1792)

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SHARDS = 16

NEIGHBOURS = 5
QUERY_EVERY = 50

# The token budget equals the corpus size, and underrepresented sources are upsampled.
MIXTURE = MixtureConfig(
    domains={
        **dict.fromkeys(["src12", "src13", "src14", "src15"], "news"),
        **dict.fromkeys(["src16", "src17", "src18"], "books"),
        "src19": "encyclopedia",
        WILDCARD: "web",
    },
    domain_weights={"web": 55, "news": 18, "books": 17, "encyclopedia": 10},
    language_weights={"en": 50, "de": 18, "fr": 17, "es": 15, WILDCARD: 2},
    max_epochs=3,
    seed=42,
)

# The same weights with a budget of 80% of the corpus tokens, sampled without replacement.
SINGLE_PASS_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)
