import sys

from shardloom.cli import main

sys.exit(main())
