"""Default hyperparameters and evaluation settings."""

SEED = 42
TRAINING_FRACTION = 0.1
COHORT_SAMPLE_SIZE = 100

NUM_USER_NEIGHBORS = 30
NUM_SONG_NEIGHBORS = 20
NUM_NEAREST_USERS = 20
TOP_N = 20

NUM_FACTORS = 10
NUM_ITERATIONS = 5
REGULARIZATION = 0.01
