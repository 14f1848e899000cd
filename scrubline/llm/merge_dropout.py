"""SentencePiece encoding with reproducible BPE-dropout, and lossless decoding."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from scrubline.llm.kernels import arrays
from scrubline.llm.kernels.piece_model import get_piece_model
from scrubline.llm.runtime import prepare_workers

_CHUNK_BYTES = 192 * 1024


class PieceCodec:
    """Column functions for a SentencePiece BPE model with byte fallback and no normalisation.

    ``model_file`` is read and validated on the driver, then broadcast to the workers. Both
    functions are row-wise, so they need no shuffle, ignore other columns and handle empty tables.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        serialized = Path(model_file).read_bytes()
        get_piece_model(serialized)
        self._model = prepare_workers(spark).sparkContext.broadcast(serialized)

    def encode(
        self, text: Column, key: Column, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode a whole text as piece ids, skipping candidate merges with probability ``dropout``.

        The result is deterministic given ``seed``, the row's ``key`` and the text, so task retries
        and duplicate rows produce the same ids. Use different keys, or a new seed per epoch, to
        vary the segmentation. Null is a valid key. Null and empty texts produce no ids.

        Without dropout the ids match the SentencePiece library, except that a literal U+2581 is
        encoded as bytes here, whereas the library turns it into a space.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be between 0 and 1")
        model = self._model

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
            encoded = [
                get_piece_model(model.value).encode(
                    texts[chunk], keys[chunk].to_numpy(), dropout
                )
                for chunk in arrays.slice_by_bytes(texts, _CHUNK_BYTES)
            ]
            return arrays.to_single_array(
                pa.chunked_array(encoded, pa.list_(pa.int32()))
            )

        # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of the ids.
        return encode_pieces.asNondeterministic()(text, xxhash64(lit(seed), key))

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to the original text, byte for byte. Empty or null input gives ``''``."""
        model = self._model

        @arrow_udf("binary")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_piece_model(model.value).decode(id_lists)

        return decode_pieces(ids).cast("string")
