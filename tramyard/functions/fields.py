"""Conversions for individual feed fields: IDs, enums and translated strings."""

import re

from tramyard.feeds import Enumeration


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal, also escaping Spark's `${variable}` substitution."""
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", text)
    return f"'{escaped}'"


def enum_name(number: str, enumeration: Enumeration) -> str:
    """Map an enum number to its name, or to the default name if it is null or unknown."""
    cases = " ".join(f"WHEN {n} THEN '{name}'" for n, name in enumeration.names.items())
    return f"CASE {number} {cases} ELSE '{enumeration.default}' END"


def parse_entity_id(entity_id: str) -> str:
    """Parse an entity ID as a bigint, or return null if it is not a signed 32-bit integer."""
    return rf"IF({entity_id} RLIKE r'^ *[+-]?\d+ *\z', bigint(try_cast({entity_id} AS INT)), NULL)"


def select_translation(
    translated: str, language: str, fallback_untagged: bool = False
) -> str:
    """Select the translation text for `language`.

    A single translation is used regardless of its language. If there are several, the first exact
    language tag match is used. Without a match, the result is null or, with `fallback_untagged`,
    the last untagged text. A selected translation with no text yields ''.
    """
    translations = f"{translated}.translation"
    position = f"IF(size({translations}) = 1, 1, int(array_position({translations}.language, {language})))"
    selected = f"IF({position} > 0, coalesce(get({translations}, {position} - 1).text, ''), NULL)"
    if not fallback_untagged:
        return selected
    untagged = f"filter({translations}, t -> coalesce(t.language, '') = '')"
    last_untagged = (
        f"try_element_at(transform({untagged}, t -> coalesce(t.text, '')), -1)"
    )
    return f"coalesce({selected}, {last_untagged})"


def file_stem(path: str) -> str:
    """Return the last component of a path, up to its first dot."""
    return f"substring_index(substring_index({path}, '/', -1), '.', 1)"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def matching_labels(conditions: dict[str, str]) -> str:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = (
        f"IF({cond}, array({literal(label)}), array())"
        for label, cond in conditions.items()
    )
    return f"concat({', '.join(labels)})"
