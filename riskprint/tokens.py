"""Token constants shared by vocabularies, training examples and models."""

from typing import NamedTuple

# Special token IDs and their names; app token IDs start after them.
PAD, UNK, CLS, SEP, MASK = 0, 1, 2, 3, 4
SPECIAL_TOKEN_NAMES = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
FIRST_APP_TOKEN = len(SPECIAL_TOKEN_NAMES)

# Label for positions excluded from the masked language modeling (MLM) loss.
IGNORE_INDEX = -100

# Default model input length, including [CLS] and [SEP], and default number of token embeddings.
MAX_LEN = 200
MODEL_VOCAB_SIZE = 10_005

# The column that holds an application's token IDs, newest app first.
TOKENS_COL = "app_name_encoded"


class SpecialTokens(NamedTuple):
    """Special token IDs used to build examples. An external model may use different IDs."""

    padding: int = PAD
    opening: int = CLS
    closing: int = SEP
    mask: int = MASK
