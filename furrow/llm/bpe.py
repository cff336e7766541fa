"""Byte-pair encoding and decoding of a corpus, in one pass and without a shuffle."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from furrow.llm.corpus import make_arrow_udf, with_struct_fields
from furrow.llm.vocabulary import Codec, load_vocabulary


class BytePairEncoding:
    """A BPE tokenizer loaded from ``tokenizer.json`` that matches the ``tokenizers`` library.

    No special tokens are added, but those already in the text are recognised and preserved on
    decoding. There is no truncation or padding. Rows are processed independently, regardless of
    their length or number.

    Only the driver reads the file. Its lookup tables are broadcast, and their size depends on the
    vocabulary rather than the corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = spark.sparkContext.broadcast(load_vocabulary(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into an ``ids`` column. Null or empty text yields no tokens."""
        encode_udf = make_arrow_udf(
            docs.sparkSession, lambda texts: self._codec.encode(texts), "array<int>"
        )
        return docs.withColumn("ids", encode_udf("text"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Null lists and null or unknown ids yield no text."""
        decode_udf = make_arrow_udf(
            df.sparkSession, lambda ids: self._codec.decode(ids), "string"
        )
        return df.withColumn("decoded", decode_udf("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker rather than two."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._codec.decode(ids)], ["ids", "decoded"]
            )

        result = make_arrow_udf(
            docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
        )("text")
        return with_struct_fields(docs, result, "ids", "decoded")

    @cached_property
    def _codec(self) -> Codec:
        """The codec, built lazily in each task on its first batch."""
        return Codec(**self._vocabulary.value)
