from flockstat.cli import main

main()
