"""Jobs that generate sales documents, maintain the vector store, and search it or ``vector_docs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillcast.config import DEFAULT_SETTINGS, Settings
from tillcast.errors import SettingsError
from tillcast.operators.retrieval import answers, documents, lexical
from tillcast.operators.retrieval.cell_index import IVFIndex
from tillcast.operators.retrieval.encoders import Encoder, SentenceModel
from tillcast.operators.retrieval.neighbours import nearest, filter_valid_embeddings
from tillcast.plans.retrieval import accuracy, stage
from tillcast.plans.retrieval.store import STORE, SalesStore
from tillcast.plans.updates.current import current_sales
from tillcast.plans.workflow.stages import run_through, stored_or_built
from tillcast.schema import FILTER_COLUMNS, TABLE_SCHEMAS, to_ddl
from tillcast.sources import files
from tillcast.sources.tables import (
    input_path,
    read_input,
    read_sales,
    create_small_dataframe,
    get_table_fingerprint,
)
from tillcast.sources.workspace import Workspace


def build_retrieval_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the sales, summarise them at fourteen grains and save a searchable store."""
    return run_through("rag", Workspace.open(spark, output_dir), data_dir, settings)


def ask_sales_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Query the sales store with each question and its filters; save the replies as a table and JSON.

    If ``output_dir`` has no store, every question gets the fallback answer.
    """
    workspace = stored_or_built("rag", spark, data_dir, output_dir, settings)
    questions_df = read_input(spark, data_dir, "analyst_questions")
    if workspace.versioned(STORE).exists:
        store = SalesStore.open(workspace, settings.retrieval)
        queries_df = store.encoded(questions_df)
        queries_df, hits_df = store.with_candidates(queries_df), store.search(
            queries_df, settings.retrieval.top_k
        )
    else:
        placeholder_columns = {
            "embedding": lit(None).cast("array<float>"),
            "n_candidates": expr("0L"),
        }
        queries_df = questions_df.withColumns(placeholder_columns)
        hits_schema = "question_id long, rank_no int, doc_id long, distance double, content string"
        hits_df = create_small_dataframe(spark, [], hits_schema)
    replies_df = answers.build_prompts(queries_df, hits_df).selectExpr(
        "question_id",
        "n_candidates",
        "embedding AS question_vector",
        "hits.content AS contents",
        "hits.distance AS distances",
        "sources",
        "prompt",
        "fallback",
    )
    return _published(workspace, "store_replies", replies_df)


def standard_question_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrieve documents for five standard business questions and save them as a table and JSON."""
    workspace = stored_or_built("rag", spark, data_dir, output_dir, settings)
    store = SalesStore.open(workspace, settings.retrieval)
    queries_df = store.encoded(stage.as_questions(workspace, stage.STANDARD_QUESTIONS))
    hits_df = store.search(queries_df, settings.retrieval.top_k).join(
        queries_df, "question_id"
    )
    columns = (
        "int(question_id) AS question_no",
        "rank_no",
        "question",
        "doc_scope",
        "content",
    )
    return _published(workspace, "standard_questions", hits_df.selectExpr(*columns))


def store_retrieval_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Measure the hit rates of vector search and lexical search per document scope."""
    workspace = stored_or_built("rag", spark, data_dir, output_dir, settings)
    store = SalesStore.open(workspace, settings.retrieval, encoder)
    questions_df = read_input(spark, data_dir, "store_questions")
    evaluation_df = accuracy.graded_questions(
        store, questions_df, settings.retrieval.top_k
    )
    return accuracy.compute_hit_rates(workspace.save("graded_questions", evaluation_df))


def refresh_retrieval_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the store with the weekly batches, encoding only documents whose text has changed."""
    workspace = stored_or_built("rag", spark, data_dir, output_dir, settings)
    store = SalesStore.open(workspace, settings.retrieval)
    sales_df = current_sales(workspace, data_dir, settings.periods.first_date)
    return store.replace_documents(
        documents.build_all_documents(sales_df.filter("outlier_in IS NULL"))
    )


def total_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build text documents for the overall and yearly sales totals."""
    amounts_df = documents.prepare_document_amounts(read_sales(spark, data_dir))
    return documents.total_documents(amounts_df, amounts_df)


def rollup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build text documents, with their grouping keys, for sales by year, month, region and category."""
    return documents.rollup_documents(
        documents.prepare_document_amounts(read_sales(spark, data_dir))
    )


def breakdown_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build text documents ranking each year's months, regions and categories, top entry first."""
    return documents.breakdown_documents(
        documents.prepare_document_amounts(read_sales(spark, data_dir))
    )


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text document for each brand, day, product and region."""
    amounts_df = documents.prepare_document_amounts(read_sales(spark, data_dir))
    return documents.entity_documents(amounts_df, amounts_df)


def sentence_embeddings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode all sales documents with the pretrained model in ``retrieval.sentence_model``."""
    if not settings.retrieval.sentence_model:
        raise SettingsError(
            "set retrieval.sentence_model to the folder of an ONNX sentence model"
        )
    documents_df = documents.build_all_documents(read_sales(spark, data_dir))
    return SentenceModel(settings.retrieval.sentence_model).encode(
        documents_df, "doc_id", "content"
    )


def build_document_term_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode stored documents as L2-normalised term-weight vectors and save the term statistics."""
    documents_df = read_input(spark, data_dir, "vector_docs")
    term_stats = lexical.TermStatistics.fit(documents_df)
    term_stats.save(Workspace.open(spark, output_dir).model_path("term_statistics"))
    return term_stats.vectors(documents_df, "doc_id", "content")


def lexical_retrieval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrieve the top-k documents for each question by lexical search, without embeddings."""
    documents_df = read_input(spark, data_dir, "vector_docs")
    questions_df = read_input(spark, data_dir, "analyst_questions")
    term_stats = lexical.TermStatistics.fit(documents_df)
    return lexical.search_by_terms(
        questions_df, documents_df, term_stats, settings.retrieval.top_k
    )


def nearest_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Retrieve the top-k documents for each question by exact nearest-neighbour search."""
    return nearest(
        *_load_valid_embeddings(spark, data_dir, settings), settings.retrieval.top_k
    )


def find_approx_nearest_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run an approximate nearest-neighbour search, probing only the IVF cells near each question.

    The index is saved in ``output_dir`` and reused until the documents or the settings change.
    """
    questions_df, documents_df = _load_valid_embeddings(spark, data_dir, settings)
    index_path = Workspace.open(spark, output_dir).table_path("cell_index")
    fingerprint = get_table_fingerprint(spark, input_path(data_dir, "vector_docs"))
    index = IVFIndex.up_to_date(
        documents_df, questions_df, settings.retrieval, index_path, fingerprint
    )
    return index.nearest(questions_df, settings.retrieval.top_k)


def retrieve_filtered_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each question's nearest documents among those that match its filters."""
    questions_df, documents_df = _load_valid_embeddings(spark, data_dir, settings)
    questions_df = questions_df.select("*", "filters.*")
    documents_df = documents_df.select("*", "metadata.*")
    return nearest(
        questions_df, documents_df, settings.retrieval.top_k, match=FILTER_COLUMNS
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrieve each question's context, build its sources and prompt, and save them as a table and JSON.

    If ``vector_docs`` is missing, every question gets the fallback answer.
    """
    workspace = Workspace.open(spark, output_dir)
    return _published(
        workspace, "prompts", _build_question_prompts(spark, data_dir, settings)
    )


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    model: answers.LanguageModel | None = None,
) -> DataFrame:
    """Send each question and its context to a language model; save the answer, sources and any error.

    ``model`` is any callable from prompt to text and defaults to the endpoint in the ``answering``
    settings. Questions that already have an answer in ``output_dir`` are skipped.
    """
    model = model or answers.ChatEndpoint(settings.answering)
    answers_table = Workspace.open(spark, output_dir).versioned("answers")
    prompts_df = _build_question_prompts(spark, data_dir, settings)
    return answers.generate_missing_answers(
        prompts_df, answers_table, model, settings.answering
    )


def _published(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Save a DataFrame as both a table and a JSON report, and return the saved table."""
    saved_df = workspace.save(name, df)
    workspace.report_rows(name, saved_df)
    return saved_df


def _load_valid_embeddings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[DataFrame]:
    """Load the questions and the documents, keeping only rows with a valid embedding."""
    input_dfs = [
        read_input(spark, data_dir, name)
        for name in ("analyst_questions", "vector_docs")
    ]
    return [
        filter_valid_embeddings(df, settings.retrieval.stored_dimensions)
        for df in input_dfs
    ]


def _build_question_prompts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    if files.exists(spark, input_path(data_dir, "vector_docs")):
        documents_df = read_input(spark, data_dir, "vector_docs")
    else:
        documents_df = create_small_dataframe(
            spark, [], to_ddl(TABLE_SCHEMAS["vector_docs"])
        )
    questions_df = read_input(spark, data_dir, "analyst_questions")
    dimensions = settings.retrieval.stored_dimensions
    k = settings.retrieval.top_k
    hits_df = nearest(
        filter_valid_embeddings(questions_df, dimensions),
        filter_valid_embeddings(documents_df.filter("content IS NOT NULL"), dimensions),
        k,
        carry=["content"],
    )
    queries_df = questions_df.select("question_id", "question")
    return answers.build_prompts(queries_df, hits_df).drop("question", "hits")
