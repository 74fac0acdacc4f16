"""Run the corpus jobs with ``python -m ledgersieve.llm`` or ``spark-submit``."""

from ledgersieve.llm.cli import main

if __name__ == "__main__":
    main()
