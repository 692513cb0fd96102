"""Default parameters of the classification and featurization jobs.

The trainer defaults reproduce the classic full-batch linear SVM: step size 1,
L2 penalty 0.01, no intercept, stop tolerance 0.001, 100 iterations. A task
without its own settings trains on 70% of its rows with split seed 20.
"""

#: Length every usable feature vector must have (the VGG16 ``fc2`` layer).
FEATURE_LENGTH = 4096

#: Share of a task's rows that go to the training side.
TRAIN_SHARE = 0.7

#: Seed of the hash-based train/test split.
SPLIT_SEED = 20

#: Iteration limit of the trainer.
ITERATIONS = 100

#: Trainer step size, L2 penalty and relative stop tolerance.
STEP_SIZE = 1.0
REG_PARAM = 0.01
TOLERANCE = 0.001

#: Side length the network expects, in pixels.
IMAGE_SIZE = 224

#: Per-channel means the network subtracts, in blue, green, red order.
BGR_MEANS = (103.939, 116.779, 123.68)

#: Report layout used when a request names none.
REPORT_STYLE = "short"

#: Folder markers that separate the image and feature trees in object paths.
IMAGES_MARKER = "/images/"
FEATURES_MARKER = "/features/"
