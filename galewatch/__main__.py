from galewatch.cli import main

main()
