"""Default parameters of the ready-made jobs."""

# Colours (or buckets) of the triangle estimates, their runs and the bucket seed.
COLORS = 4
RUNS = 5
SEED = 42
HASH_ROW = 0
# Colour count of the exact colour-triple count and of the colour-estimate job.
EXACT_COLORS = 8
JOB_COLORS = 8
JOB_RUNS = 3
# Colour counts compared by the accuracy sweep.
SWEEP_COLORS = (1, 2, 4, 8, 16)
# Hubs listed per graph.
TOP_DEGREES = 10
# Links suggested per vertex, and the neighbours that a suggestion must share.
SUGGESTIONS = 10
SHARED_NEIGHBOURS = 2
# The truss number that every edge of a tight group reaches.
TIGHT = 4

# Item range [LEFT, RIGHT], sketch shape D x W and top-K size of the stream statistics.
LEFT = -1000
RIGHT = 1_000_000_000
DEPTH = 5
WIDTH = 64
TOP_K = 10
# Share of n an estimate must reach to count as a heavy hitter.
PHI = 0.05
# Item threshold of the stream program, and the smaller one the batch-acceptance report uses.
THRESHOLD = 10_000_000
REPORT_THRESHOLD = 1_000
# Files read at once by the stream that ends itself; share that makes an item frequent in a running stream.
FILES_PER_TRIGGER = 1_000
STREAM_PHI = 0.01
# Edges of one graph that the streamed triangle estimate holds.
HELD_EDGES = 100_000
# Sliding windows of sending time.
WINDOW_SECONDS = 3600
STEP_SECONDS = 600
# Sketch shapes compared by the accuracy sweep.
SWEEP_SHAPES = ((1, 64), (3, 64), (5, 64), (5, 256), (7, 1024))
