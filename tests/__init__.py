import os

# The tests' small matrix operations are much slower when NumPy's threads compete with Spark for CPU cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
