"""Prompt assembly, batch generation and grading with caller-supplied language models.

A *model factory* is a picklable zero-argument callable returning ``model(prompt, **options) -> str``.
It is called once per task, so an expensive client or model is created once per partition and
reused for every row in it. Model calls run inside ``mapInPandas`` over Arrow batches; the
number of concurrent calls is the number of partitions of the input, which the caller sets
with ``repartition`` to respect a rate limit.

Task retries repeat model calls, so callers write generated answers to a table before grading
them (see the answering job).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from qalyze.functions.text import strip_ws

# Refusal the model must give when the context does not cover the question.
REFUSAL = "Mi dispiace, ma le informazioni disponibili non mi permettono di rispondere a questa domanda."

GENERAL_ROLE = "Sei un assistente medico che risponde alle domande dei pazienti."
ANXIETY_ROLE = ("Sei uno psicologo specializzato nei disturbi d'ansia e rispondi con calma e empatia "
                "alle domande dei pazienti.")

_PROMPT_BODY = (
    "{role}\n"
    "Rispondi in italiano usando soltanto le informazioni del contesto qui sotto, senza aggiungere altro.\n"
    "Apri la risposta con un saluto e chiudila con una formula di congedo.\n"
    "Se il contesto non contiene la risposta, scrivi esattamente: \"" + REFUSAL + "\"\n\n"
    "Contesto:\n%s\n\n"
    "Domanda: %s\n"
    "Risposta:"
)

TEMPLATES = {
    "generale": _PROMPT_BODY.replace("{role}", GENERAL_ROLE),
    "ansia": _PROMPT_BODY.replace("{role}", ANXIETY_ROLE),
}

GRADING_TEMPLATE = (
    "Assegna un solo voto da 1 a 10 alla risposta in fondo, secondo questi criteri:\n"
    "- pertinenza: risponde a cio' che viene chiesto\n"
    "- completezza: usa quanto il contesto offre\n"
    "- coerenza: non si contraddice\n"
    "- leggibilita': si capisce alla prima lettura\n"
    "Rispondi con una riga nel formato \"Voto: N\" seguita da una breve motivazione.\n\n"
    "Domanda: %s\n\nContesto:\n%s\n\nRisposta da valutare:\n%s\n"
)

GENERATION_OPTIONS = {"max_tokens": 1000, "temperature": 0.4, "top_p": 0.9}


def build_prompts(questions: DataFrame, hits: DataFrame, answers: DataFrame) -> DataFrame:
    """One prompt per question from its ranked hits (with the trimmed question and the context).

    ``questions``: question_id, question, template. ``hits``: question_id, rank, url. ``answers``:
    url, answer (rows equal in url are copies). Copies are reduced to one answer per url by a
    partial aggregate before the join, so a url stored many times cannot multiply the hits. The
    context lists each hit's answer once, in rank order; it is assembled per question after a
    shuffle on question_id, and each collected list holds at most k entries.
    """
    found = answers.join(hits.select("url").distinct(), "url", "left_semi")
    one_answer = found.groupBy("url").agg(F.min("answer").alias("answer"))
    ranked = hits.join(one_answer, "url", "left")
    context = (ranked.groupBy("question_id")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "answer"))).alias("_hits")))
    lines = F.transform(F.col("_hits"),
                        lambda h: F.format_string("[%d] %s", h["rank"], F.coalesce(h["answer"], F.lit(""))))
    q = questions.select("question_id", "template", strip_ws(F.col("question")).alias("question"))
    joined = q.join(context, "question_id", "left")
    ctx = F.coalesce(F.array_join(lines, "\n"), F.lit(""))
    prompt = (F.when(F.col("template") == "ansia", F.format_string(TEMPLATES["ansia"], ctx, F.col("question")))
              .otherwise(F.format_string(TEMPLATES["generale"], ctx, F.col("question"))))
    return joined.select("question_id", "template",
                         F.coalesce(F.size("_hits"), F.lit(0)).cast("int").alias("n_context"),
                         prompt.alias("prompt"), "question", ctx.alias("context"))


def generate(prompts: DataFrame, model_factory: Callable[[], Callable[..., str]], prompt_col: str = "prompt",
             keep: tuple[str, ...] = ("question_id",), options: dict | None = None,
             output_col: str = "generated", concurrency: int | None = None) -> DataFrame:
    """One completion per row: ``keep`` columns, ``output_col`` (NULL on failure) and ``error``.

    Rows are spread over ``concurrency`` tasks that call the model at once; the default is one for
    each core, and services with a rate limit need fewer. Rows without a prompt make no call.
    """
    opts = dict(GENERATION_OPTIONS if options is None else options)
    keep = list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for batch in batches:
            outs, errors = [], []
            for prompt in batch[prompt_col]:
                if prompt is None:
                    outs.append(None)
                    errors.append(None)
                    continue
                try:
                    outs.append(model(prompt, **opts))
                    errors.append(None)
                except Exception as exc:
                    outs.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = batch[keep].reset_index(drop=True)
            out[output_col] = pd.Series(outs, dtype="object")
            out["error"] = pd.Series(errors, dtype="object")
            yield out

    schema = StructType(prompts.select(*keep).schema.fields
                        + [StructField(output_col, StringType()), StructField("error", StringType())])
    rows = prompts.select(*keep, prompt_col)
    rows = rows.repartition(concurrency or prompts.sparkSession.sparkContext.defaultParallelism)
    return rows.mapInPandas(run, schema)


def grading_prompts(answers: DataFrame) -> DataFrame:
    """Add ``grading_prompt`` from question, context and generated answer; NULL if there is no answer."""
    return answers.withColumn("grading_prompt", F.when(F.col("generated").isNotNull(), F.format_string(
        GRADING_TEMPLATE, F.col("question"), F.coalesce(F.col("context"), F.lit("")), F.col("generated"))))


def parse_score(text) -> F.Column:
    """The 1-10 score of a grader reply ('Voto: 7', or the first number from 1 to 10)."""
    after_colon = F.regexp_extract(text, r"(?i)voto[^:\n]*:\s*(10|[1-9])\b", 1)
    labelled = F.when(after_colon != "", after_colon).otherwise(F.regexp_extract(text, r"(?i)voto\D{0,3}(10|[1-9])\b", 1))
    bare = F.regexp_extract(text, r"\b(10|[1-9])\b", 1)
    return F.when(labelled != "", labelled).otherwise(F.when(bare != "", bare)).try_cast("int")


def grade(answers: DataFrame, model_factory: Callable[[], Callable[..., str]],
          keep: tuple[str, ...] = ("question_id",)) -> DataFrame:
    """Ask a model to grade each generated answer; returns ``keep``, grade text, score and error."""
    prompts = grading_prompts(answers)
    graded = generate(prompts, model_factory, "grading_prompt", keep, {"max_tokens": 200, "temperature": 0.0},
                      output_col="grade_text")
    return graded.withColumn("score", parse_score(F.col("grade_text")))


# ---- deterministic offline models -------------------------------------------------------------

_PASSAGE_START = re.compile(r"^\[\d+\] ", re.MULTILINE)
_WORD = re.compile(r"\w+", re.UNICODE)


class ExtractiveResponder:
    """Offline stand-in for a language model: answers with sentences of the context.

    Greets, quotes the sentences of all passages that share most words with the question (the
    earlier one if equal) and closes; without context it gives the refusal. Deterministic, so a
    pipeline run without a served model is reproducible.
    """

    def __init__(self, max_sentences: int = 3):
        self.max_sentences = max_sentences

    def __call__(self, prompt: str, **options) -> str:
        context, _, question = (prompt or "").rpartition("Domanda:")
        passages = [text.strip() for text in _PASSAGE_START.split(context)[1:] if text.strip()]
        if not passages:
            return REFUSAL
        sentences = [s for text in passages for s in re.split(r"(?<=[.!?])\s+", text)]
        asked = set(_WORD.findall(question.lower()))
        shared = [len(asked & set(_WORD.findall(s.lower()))) for s in sentences]
        best = sorted(range(len(sentences)), key=lambda i: -shared[i])[: self.max_sentences]
        body = " ".join(sentences[i] for i in sorted(best))
        limit = int(options.get("max_tokens", 1000))
        words = body.split()
        return "Buongiorno, " + " ".join(words[:limit]) + "\nCordiali saluti."


class OverlapGrader:
    """Offline stand-in for a grading model: scores word overlap between answer and context."""

    def __call__(self, prompt: str, **options) -> str:
        text = prompt or ""
        context = text.split("Contesto:", 1)[-1].split("Risposta da valutare:", 1)[0]
        answer = text.split("Risposta da valutare:", 1)[-1]
        ctx_words = set(_WORD.findall(context.lower()))
        ans_words = _WORD.findall(answer.lower())
        if not ans_words:
            return "Voto: 1\nRisposta vuota."
        share = sum(1 for w in ans_words if w in ctx_words) / len(ans_words)
        score = max(1, min(10, 1 + int(round(share * 9))))
        return f"Voto: {score}\nQuota di parole supportate dal contesto: {share:.2f}."


def extractive_responder_factory() -> ExtractiveResponder:
    return ExtractiveResponder()


def overlap_grader_factory() -> OverlapGrader:
    return OverlapGrader()
