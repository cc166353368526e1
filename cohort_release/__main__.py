import sys

from cohort_release.cli import main

if __name__ == "__main__":
    sys.exit(main())
