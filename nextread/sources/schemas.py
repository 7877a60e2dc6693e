"""Input table schemas. Timestamps are stored without a time zone and interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


READER_HISTORIES = _schema(
    user_id=StringType(),
    user_type=StringType(),
    history_size=IntegerType(),
    history=StringType(),
    timestamp_history=StringType(),
    number_of_clicks_history=StringType(),
    time_on_page_history=StringType(),
    scroll_percentage_history=StringType(),
    page_visits_count_history=StringType(),
    timestamp_history_new=StringType(),
)
ARTICLES = _schema(
    page=StringType(),
    url=StringType(),
    issued=StringType(),
    modified=StringType(),
    title=StringType(),
    body=StringType(),
    caption=StringType(),
)
PAGE_VIEWS = _schema(
    view_id=LongType(),
    user_id=StringType(),
    user_type=StringType(),
    history_size=IntegerType(),
    page_id=StringType(),
    viewed_at=TimestampType(),
    number_of_clicks=IntegerType(),
    time_on_page=LongType(),
    scroll_percentage=DoubleType(),
    page_visits_count=IntegerType(),
    received_at=TimestampType(),
)
HOLDOUT_READS = _schema(line_no=LongType(), user_id=StringType(), history=StringType())
REC_REQUESTS = _schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    user_id=StringType(),
    max_results=IntegerType(),
    min_score=DoubleType(),
)
LANDING_FILES = _schema(
    file_path=StringType(), arrived_at=TimestampType(), file_text=StringType()
)
TREE_NODE = _schema(
    feature=StringType(),
    threshold=DoubleType(),
    null_left=BooleanType(),
    left_node=IntegerType(),
    right_node=IntegerType(),
    leaf_value=DoubleType(),
)
RANKER_TREES = _schema(
    tree_id=LongType(),
    model_version=LongType(),
    model_alias=StringType(),
    nodes=ArrayType(TREE_NODE),
)
STOP_WORDS = _schema(word=StringType(), word_list=StringType())
WORD_LEMMAS = _schema(word=StringType(), lemma=StringType())

TABLE_SCHEMAS = {
    "reader_histories": READER_HISTORIES,
    "articles": ARTICLES,
    "page_views": PAGE_VIEWS,
    "holdout_reads": HOLDOUT_READS,
    "rec_requests": REC_REQUESTS,
    "landing_files": LANDING_FILES,
    "ranker_trees": RANKER_TREES,
    "stop_words": STOP_WORDS,
    "word_lemmas": WORD_LEMMAS,
}
