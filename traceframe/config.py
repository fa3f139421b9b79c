"""Constants shared by the operators.

Values that define the exported trace format are stated here once, in plain
text, so that every operator and test uses the same ones.
"""

# Longest text kept in a trace field before it is cut (in Unicode code points).
MAX_TEXT_CHARS = 50_000

# Marker appended to cut text; the number is the count of removed characters.
TRUNCATION_MARKER_FMT = "\n\n[...truncated, {n} more chars]"

# Byte limit of one exported record, and the value that replaces a field that
# had to be dropped to fit.
MAX_RECORD_BYTES = 1_000_000
SIZE_CAP_MARKER = "<truncated due to size exceeding limit>"

# Value of masked fields when the mask function fails on a record.
MASK_FAILED_MARKER = "<fully masked due to failed mask function>"

# Default trace name prefix and command namespace.
DEFAULT_PREFIX = "Agent"
DEFAULT_NAMESPACE = "tracing"

# Model of responses that name none, under the older rules.
DEFAULT_MODEL = "agent"

# Score names.
TURN_SCORE = "turn_feedback"
SESSION_SCORE = "session_feedback"

# Session entries older than this before "now" are pruned (hours).
SESSION_TTL_HOURS = 24

# Interrupted-turn recovery looks for a transcript turn that started at most
# this many seconds before the prompt event was received.
PROMPT_MATCH_SLACK_SECONDS = 5

# Unicode white space (the White_Space property), written as one character
# class that both Java regular expressions and RE2 accept.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NOT_WS = r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Chunk sizes of the ordered scans.  Rows of one file (or session) are split
# into chunks of a bounded size so that no single task has to hold a whole hot
# file; see traceframe.operators.ordered.
LINE_CHUNK_BYTES = 1 << 26          # transcript bytes per numbering chunk
LINE_CHUNK_LINES = 1 << 16          # numbered lines per chunk of later scans
EVENT_CHUNK_SECONDS = 3600          # hook-event time per chunk of a session
