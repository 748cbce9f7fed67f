"""Entry point for ``python -m riskprint``: run one job and print its report as JSON."""

from riskprint.cli import main

if __name__ == "__main__":
    main()
