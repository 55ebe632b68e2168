import sys

from cohort_courier.cli import main

if __name__ == "__main__":
    sys.exit(main())
