"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from riskprint.session import build_session
