"""Fixed word lists used by the summaries.

Both lists are part of the result definition: changing a single entry changes
the numbers the stop-word and pronoun jobs report.
"""

from __future__ import annotations

# English stop words removed by the stop-word summary: 127 words, alphabetical.
# The list keeps "done", "s" and "t" and lacks "us", "mine", "don" and "dont".
STOPWORDS: tuple[str, ...] = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and",
    "any", "are", "as", "at", "be", "because", "been", "before", "being", "below",
    "between", "both", "but", "by", "can", "did", "do", "does", "doing", "done",
    "down", "during", "each", "few", "for", "from", "further", "had", "has", "have",
    "having", "he", "her", "here", "hers", "herself", "him", "himself", "his", "how",
    "i", "if", "in", "into", "is", "it", "its", "itself", "just", "me",
    "more", "most", "my", "myself", "no", "nor", "not", "now", "of", "off",
    "on", "once", "only", "or", "other", "our", "ours", "ourselves", "out", "over",
    "own", "s", "same", "she", "should", "so", "some", "such", "t", "than",
    "that", "the", "their", "theirs", "them", "themselves", "then", "there", "these", "they",
    "this", "those", "through", "to", "too", "under", "until", "up", "very", "was",
    "we", "were", "what", "when", "where", "which", "while", "who", "whom", "why",
    "will", "with", "you", "your", "yours", "yourself", "yourselves",
)

# First-person pronoun groups: singular ("me_count") and plural ("we_count").
PRONOUNS: dict[str, tuple[str, ...]] = {
    "me_count": ("i", "me", "mine", "my"),
    "we_count": ("our", "ours", "us", "we"),
}
