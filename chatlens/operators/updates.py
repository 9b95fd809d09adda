"""Transform raw chat updates: nested records containing a new message, an edit, a channel post or none of these."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_KINDS = ("message", "edited_message", "channel_post")
# Placeholder that existing consumers receive for a missing first or last name.
MISSING_NAME = "undefined"


def is_forwarded() -> Column:
    """Check whether an update is a new message with a sender and a chat. Text is not required."""
    return F.col("message.from").isNotNull() & F.col("message.chat").isNotNull()


def envelope_columns(missing_name: str | None = MISSING_NAME) -> list[Column]:
    """Return the seven envelope columns for an update's new message.

    Private chats have no title or name, so these fall back to the sender's full name and username. With
    ``missing_name=None``, a missing first or last name is omitted.
    """
    message = F.col("message")
    sender, chat = message["from"], message["chat"]
    name_parts = (
        F.coalesce(sender[part], F.lit(missing_name))
        for part in ("first_name", "last_name")
    )
    full_name = F.concat_ws(" ", *name_parts)
    return [
        message["text"].alias("message"),
        full_name.alias("user_full_name"),
        sender["username"].alias("from_username"),
        message["date"].alias("date"),
        F.coalesce(F.nullif(chat["title"], F.lit("")), full_name).alias("chat_title"),
        F.coalesce(F.nullif(chat["chat_name"], F.lit("")), sender["username"]).alias(
            "chat_name"
        ),
        chat["id"].alias("chat_id"),
    ]


def flatten(updates: DataFrame, missing_name: str | None = MISSING_NAME) -> DataFrame:
    """Select ``update_id`` and the envelope columns of each forwarded update. Duplicates are preserved."""
    return updates.filter(is_forwarded()).select(
        "update_id", *envelope_columns(missing_name)
    )


def count_updates_by_kind(updates: DataFrame) -> DataFrame:
    """Count deliveries, distinct updates, deliveries with text and forwarded messages per update kind."""
    kind_info = F.coalesce(
        *(
            F.when(
                F.col(kind).isNotNull(),
                F.struct(
                    F.lit(kind).alias("kind"),
                    F.col(f"{kind}.text").isNotNull().alias("has_text"),
                ),
            )
            for kind in UPDATE_KINDS
        )
    )
    return updates.groupBy(
        F.coalesce(kind_info["kind"], F.lit("other")).alias("kind")
    ).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("update_id").alias("updates"),
        F.count_if(kind_info["has_text"]).alias("with_text"),
        F.count_if(is_forwarded()).alias("forwarded"),
    )


def extract_message_versions(updates: DataFrame) -> DataFrame:
    """Extract ``chat_id, message_id, update_id, text, is_edit`` from each new or edited message."""
    is_edit = F.col("message").isNull()

    def get_message_field(path: str) -> Column:
        return F.when(is_edit, F.col(f"edited_message.{path}")).otherwise(
            F.col(f"message.{path}")
        )

    versions = updates.select(
        get_message_field("chat.id").alias("chat_id"),
        get_message_field("message_id").alias("message_id"),
        "update_id",
        get_message_field("text").alias("text"),
        is_edit.alias("is_edit"),
    )
    return versions.dropna(subset=["chat_id", "message_id"])
