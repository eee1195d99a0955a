"""Digests for verifying that formatted conversations round-trip to their original turns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chat import ChatTemplate, format_conversations


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    A digest covers a whole conversation, so the few that span multiple segments are reassembled
    here. Training data does not need this step.
    """
    examples = format_conversations(turns, template)
    segment = F.struct("segment", "formatted", "loss_spans")
    unsplit = examples.filter("n_segments = 1").select("conv_id", F.array(segment))
    split_groups = examples.filter("n_segments > 1").groupBy("conv_id")
    convs = split_groups.agg(
        F.sort_array(F.collect_list(segment)).alias("segments")
    ).union(unsplit)

    parsed_turns = F.transform(
        "segments", lambda s: template.read_turns(s["formatted"])
    )
    loss_texts = F.zip_with(
        "segments.formatted", "segments.loss_spans", template.read_spans
    )
    lines = F.transform(
        "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    return convs.select(
        "conv_id",
        F.flatten(parsed_turns).alias("turns"),
        F.array_join(F.flatten(loss_texts), "").alias("learned"),
        F.length(F.array_join("segments.formatted", ""))
        .cast("long")
        .alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
